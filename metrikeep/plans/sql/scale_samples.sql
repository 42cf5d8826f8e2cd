WITH factors AS (
    SELECT itemid, units, CASE
        WHEN regexp_full_match(formula, '-?([0-9]{1,6}(\.[0-9]{0,6})?|\.[0-9]{1,6})') THEN formula
    END AS factor
    FROM mon_items
)
SELECT DISTINCT seq, itemid, clock,
    if(series = 'history', value_float * factor::DOUBLE, NULL) AS scaled_float,
    if(series = 'history', NULL, value_uint * factor::DECIMAL(12, 6))::DECIMAL(38, 6)
        AS scaled_uint,
    units
FROM mon_samples JOIN factors USING (itemid)
WHERE series IN ('history', 'history_uint')
