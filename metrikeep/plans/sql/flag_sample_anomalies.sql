WITH gauges AS (
    SELECT series, itemid, clock, seq, number, clock < 1705881600 AS trains,
        median(number) FILTER (clock < 1705881600) OVER (PARTITION BY series, itemid) AS center
    FROM {{numeric_samples}} JOIN mon_items USING (itemid)
    WHERE starts_with(series, 'history') AND delta = 0 AND valuemap IS NULL
), spreads AS (
    SELECT series, itemid, median(abs(number - center)) AS spread
    FROM gauges
    WHERE trains
    GROUP BY series, itemid
    HAVING count(*) >= 10 AND spread > 0
)
SELECT seq, itemid, clock, number AS value, center, spread, (number - center) / spread AS score
FROM gauges JOIN spreads USING (series, itemid)
WHERE NOT trains AND round(abs(score), 6) > 6
