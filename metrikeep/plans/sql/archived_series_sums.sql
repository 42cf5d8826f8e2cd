-- The control sums of an archive without raw numbers.
SELECT series, count(*) AS n_rows, count(DISTINCT itemid) AS n_items,
    count(*) FILTER (
        value_float IS NOT NULL OR value_uint IS NOT NULL OR value_text IS NOT NULL
    ) AS n_values,
    coalesce(sum(value_uint), 0) AS uint_sum,
    coalesce(sum(strlen(value_text)), 0)::BIGINT AS text_bytes
FROM mon_samples
WHERE series NOT IN ('history', 'history_uint')
GROUP BY series
