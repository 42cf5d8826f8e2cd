SELECT path, regexp_replace(content, '\n*$', e'\n') AS record, strlen(record) AS n_bytes
FROM spool_files
WHERE kind = 'trap_raw'
