SELECT 'mon_hosts' AS table_name, count(*) AS n_rows FROM mon_hosts
UNION ALL SELECT 'mon_items', count(*) FROM mon_items
UNION ALL SELECT 'mon_triggers', count(*) FROM mon_triggers
UNION ALL SELECT 'mon_events', count(*) FROM mon_events
UNION ALL SELECT 'bookkeeping', count(*) FROM bookkeeping
UNION ALL SELECT 'global_macros', count(*) FROM global_macros
UNION ALL SELECT 'mon_samples', count(*) FROM mon_samples
