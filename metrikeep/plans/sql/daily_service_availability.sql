WITH cells AS (
    SELECT DISTINCT serviceid, midnight::DATE AS day,
        epoch(timezone('Europe/Riga', midnight))::BIGINT AS from_s,
        epoch(timezone('Europe/Riga', midnight + INTERVAL 1 DAY))::BIGINT AS to_s
    FROM mon_triggers,
        generate_series(TIMESTAMP '2023-10-21', TIMESTAMP '2024-02-04', INTERVAL 1 DAY) d(midnight)
    WHERE serviceid IS NOT NULL
), daily AS (
    SELECT c.serviceid, day, to_s - from_s AS day_s, coalesce(
        sum(least(till, to_s) - greatest(since, from_s)) FILTER (since IS NOT NULL), 0
    )::BIGINT AS problem_s
    FROM cells c
    LEFT JOIN {{service_downtime}} d ON d.serviceid = c.serviceid AND since < to_s AND till > from_s
    GROUP BY ALL
)
SELECT *, 100 * (day_s - problem_s) / day_s AS sla,
    100 * sum(day_s - problem_s) OVER last_30 / sum(day_s) OVER last_30 AS sla_30d
FROM daily
WINDOW last_30 AS (PARTITION BY serviceid ORDER BY day ROWS 29 PRECEDING)
