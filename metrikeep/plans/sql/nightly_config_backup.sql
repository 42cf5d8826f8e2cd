WITH removed AS (
    SELECT 'mon_events' AS table_name, count(*) AS n_removed
    FROM {{purge_orphan_events}}
    WHERE NOT (source = 3 AND object = 0)
    UNION ALL
    SELECT 'mon_samples', count(*) FROM {{sample_successors}} WHERE unchanged
)
SELECT table_name, n_rows AS rows_in, n_rows - coalesce(n_removed, 0) AS rows_kept,
    if(table_name = 'mon_samples', 0, rows_kept) AS rows_backed_up
FROM {{table_sizes}} LEFT JOIN removed USING (table_name)
