SELECT series, itemid, floor(clock / 3600)::BIGINT * 3600 AS hour_clock, count(*) AS num,
    min(number) AS value_min, avg(number) AS value_avg, max(number) AS value_max
FROM {{numeric_samples}}
WHERE starts_with(series, 'history')
GROUP BY ALL
