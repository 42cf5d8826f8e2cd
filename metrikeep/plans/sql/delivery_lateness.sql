WITH delivered AS (
    SELECT DISTINCT series, seq,
        max(clock) OVER (PARTITION BY series, itemid ORDER BY seq) - clock AS late_by
    FROM mon_samples
)
SELECT series, count(*) AS n_samples, count(*) FILTER (late_by > 3600) AS n_hour_late,
    count(*) FILTER (late_by > 86400) AS n_day_late,
    count(*) FILTER (late_by > 864000) AS n_past_cold, max(late_by) AS max_late_s
FROM delivered
GROUP BY series
