WITH outcomes AS (
    SELECT 'events' AS table_name, coalesce(reason, 'kept') AS outcome
    FROM mon_events e
    LEFT JOIN {{purge_orphan_events}} o
        ON o.eventid = e.eventid AND NOT (o.source = 3 AND o.object = 0)
    UNION ALL
    SELECT series, coalesce(reason, if(unchanged, 'unchanged', 'kept'))
    FROM {{sample_successors}} LEFT JOIN {{purge_unkept_samples}} USING (series, itemid)
)
SELECT table_name, outcome, count(*) AS n_rows,
    if(outcome = 'kept' AND table_name NOT IN ('history', 'history_uint'), n_rows, 0) AS n_archived
FROM outcomes
GROUP BY table_name, outcome
