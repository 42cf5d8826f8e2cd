WITH clocks AS (
    SELECT DISTINCT itemid, clock FROM mon_samples WHERE starts_with(series, 'history')
)
SELECT itemid, lag(clock) OVER (PARTITION BY itemid ORDER BY clock) AS gap_start, clock AS gap_end,
    hostid, (gap_end - gap_start) // delay - 1 AS missed_polls
FROM clocks JOIN mon_items USING (itemid)
WHERE status = 0 AND delay > 0
QUALIFY gap_end - gap_start > 3 * delay::BIGINT
