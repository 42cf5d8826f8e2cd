-- The samples that are newer than all of their item delivered before, with the accepted one before.
WITH accepted AS (
    SELECT * FROM (SELECT DISTINCT * FROM mon_samples)
    WHERE series <> 'history_uint' OR value_uint IS NOT NULL
    QUALIFY coalesce(clock > max(clock) OVER (
        PARTITION BY series, itemid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT *, lag(clock) OVER item AS previous_clock, lag(value_text) OVER item AS previous_text,
    lag(value_uint) OVER item AS previous_uint
FROM accepted
WINDOW item AS (PARTITION BY series, itemid ORDER BY seq)
