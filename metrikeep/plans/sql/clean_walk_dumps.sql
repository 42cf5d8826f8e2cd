WITH files AS (
    SELECT path, string_split(content, e'\n') AS lines FROM spool_files WHERE kind = 'walk'
), numbered AS (
    SELECT path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files
), kept AS (
    SELECT *, line[strpos(line, ' = ') + 3:] AS rest
    FROM numbered
    WHERE regexp_matches(line, '^\.[0-9]') AND contains(line, ' = ') AND NOT ends_with(line, 'NULL')
        AND NOT regexp_matches(line, ' = STRING: [0-9a-f]+:[0-9a-f]{4}')
)
SELECT path, line_no,
    nullif(regexp_extract(split_part(path, '/', -1), '\d+\.\d+\.\d+\.\d+'), '') AS ip,
    split_part(line, ' = ', 1) AS oid, nullif(regexp_extract(rest, '^([\w-]+): ', 1), '') AS type,
    regexp_replace(rest, '^[\w-]+: ', '') AS value
FROM kept
