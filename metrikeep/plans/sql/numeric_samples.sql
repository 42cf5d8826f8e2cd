-- Each numeric sample once, if it has a finite value.
SELECT DISTINCT series, itemid, clock, seq, value_uint,
    CASE WHEN series IN ('history', 'trends') THEN value_float ELSE value_uint::DOUBLE END AS number
FROM mon_samples
WHERE series IN ('history', 'history_uint', 'trends', 'trends_uint') AND isfinite(number)
