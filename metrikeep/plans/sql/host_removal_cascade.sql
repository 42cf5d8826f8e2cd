WITH gone AS {{unreachable_hosts}}, items AS (
    SELECT itemid, if(hostid IN (SELECT hostid FROM gone), 'cascaded', 'kept') AS fate
    FROM mon_items
), fates AS (
    SELECT 'items' AS table_name, fate FROM items
    UNION ALL
    SELECT 'hosts', if(hostid IN (SELECT hostid FROM gone), 'cascaded', 'kept') FROM mon_hosts
    UNION ALL
    SELECT series, coalesce(fate, 'orphaned') FROM mon_samples LEFT JOIN items USING (itemid)
    UNION ALL
    SELECT 'events',
        if(source = 3 AND object = 4 AND objectid IS NOT NULL, coalesce(fate, 'orphaned'), 'kept')
    FROM mon_events LEFT JOIN items ON itemid = objectid
    UNION ALL
    SELECT unnest(['hosts', 'items', 'events']), NULL
)
SELECT table_name, count(fate) AS rows_in, count(*) FILTER (fate = 'cascaded') AS rows_cascaded,
    count(*) FILTER (fate = 'orphaned') AS rows_orphaned,
    count(*) FILTER (fate = 'kept') AS rows_kept
FROM fates
GROUP BY table_name
