SELECT series AS table_name, partition_name, upper_bound, n_rows
FROM {{partition_stats}}
WHERE NOT expired
UNION ALL
SELECT 'sessions', '', NULL, count(*)
FROM bookkeeping
WHERE tbl = 'sessions' AND row_id NOT IN (SELECT sessionid FROM {{expire_sessions}})
UNION ALL
SELECT 'auditlog_details', '', NULL, count(*)
FROM bookkeeping
WHERE tbl = 'auditlog_details'
    AND row_id NOT IN (SELECT detailid FROM {{purge_orphan_audit_details}})
