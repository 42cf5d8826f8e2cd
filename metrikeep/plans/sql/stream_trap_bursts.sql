WITH gaps AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY address ORDER BY micros, trap_id) AS gap
    FROM {{distinct_traps}}
), numbered AS (
    SELECT *, count(*) FILTER (gap > 300000000)
        OVER (PARTITION BY address ORDER BY micros, trap_id) AS burst
    FROM gaps
)
SELECT first(trap_id ORDER BY micros, trap_id) AS first_trap_id, address,
    min(second) AS first_clock, max(second) AS last_clock, count(*) AS n_traps
FROM numbered
GROUP BY address, burst
