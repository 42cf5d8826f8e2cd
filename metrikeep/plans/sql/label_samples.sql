WITH coded AS (
    SELECT seq, itemid, clock, valuemap, CASE
        WHEN series = 'history_uint' THEN try_cast(value_uint AS BIGINT)
        WHEN value_float = floor(value_float) THEN try_cast(value_float AS BIGINT)
    END AS code
    FROM mon_samples JOIN mon_items USING (itemid)
    WHERE series IN ('history', 'history_uint') AND valuemap IS NOT NULL
)
SELECT seq, itemid, clock, code, min(newvalue) AS label
FROM coded LEFT JOIN {{value_maps}} ON name = valuemap AND value = code
GROUP BY ALL
