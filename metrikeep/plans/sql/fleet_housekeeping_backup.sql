WITH permanent AS {{permanent_rows}}, tested AS (
    SELECT server, db, tbl,
        CASE WHEN tbl = 'events' AND source = 3 AND object = 4 THEN objectid
            WHEN tbl IN ('history', 'history_uint', 'history_str', 'history_log', 'history_text',
                'trends', 'trends_uint') THEN itemid END AS item,
        CASE WHEN tbl = 'events' AND source IN (0, 3) AND object = 0 THEN objectid END AS trig
    FROM permanent
), checked AS (
    SELECT *,
        (item IS NULL OR EXISTS (FROM permanent p WHERE p.server = t.server AND p.db = t.db
            AND p.tbl = 'items' AND p.itemid = t.item))
        AND (trig IS NULL OR EXISTS (FROM permanent p WHERE p.server = t.server AND p.db = t.db
            AND p.tbl = 'triggers' AND p.triggerid = t.trig)) AS kept
    FROM tested t
)
SELECT server, db, tbl, count(*) AS rows_in, count(*) FILTER (kept) AS rows_kept,
    if(tbl IN ('history', 'history_uint'), 0, rows_kept) AS rows_backed_up
FROM checked
GROUP BY server, db, tbl
