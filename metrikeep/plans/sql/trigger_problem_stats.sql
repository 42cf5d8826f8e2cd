WITH raised AS (
    SELECT *, if(r_clock >= clock, r_clock - clock, NULL) AS duration, count(*) OVER (
        PARTITION BY triggerid ORDER BY clock RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING
    ) AS in_hour
    FROM {{problems}}
)
SELECT triggerid, priority, count(eventid) AS n_problems,
    count(eventid) FILTER (r_clock IS NULL) AS n_open,
    min(clock) FILTER (r_clock IS NULL) AS oldest_open,
    avg(duration) AS mean_s, median(duration) AS median_s, coalesce(max(in_hour), 0) AS peak_hour
FROM mon_triggers LEFT JOIN raised USING (triggerid)
GROUP BY triggerid, priority
