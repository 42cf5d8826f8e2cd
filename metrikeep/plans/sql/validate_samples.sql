WITH checked AS (
    SELECT series, s.itemid, CASE
        WHEN row_number() OVER (PARTITION BY seq) > 1 THEN 'copy'
        WHEN i.itemid IS NULL THEN 'unknown_item'
        WHEN NOT CASE value_type
            WHEN 0 THEN series IN ('history', 'trends')
            WHEN 1 THEN series = 'history_str'
            WHEN 2 THEN series = 'history_log'
            WHEN 3 THEN series IN ('history_uint', 'trends_uint')
            WHEN 4 THEN series = 'history_text'
            ELSE false END THEN 'wrong_series'
        WHEN CASE value_type
            WHEN 0 THEN value_float IS NULL OR NOT isfinite(value_float)
            WHEN 3 THEN value_uint IS NULL
            ELSE value_text IS NULL END THEN 'no_value'
        WHEN clock > 1707134400 THEN 'future'
        ELSE 'ok' END AS verdict
    FROM mon_samples s LEFT JOIN mon_items i ON i.itemid = s.itemid
)
SELECT series, verdict, count(*) AS n_rows, count(DISTINCT itemid) AS n_items
FROM checked
GROUP BY series, verdict
