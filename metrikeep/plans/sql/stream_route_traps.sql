SELECT hostid, count(DISTINCT trap_id) FILTER (itemid IS NOT NULL) AS n_matched,
    count(*) FILTER (itemid IS NULL) AS n_fallback,
    last(trap_id ORDER BY micros, trap_id) AS last_trap_id
FROM {{route_traps}} JOIN {{distinct_traps}} USING (trap_id)
WHERE hostid IS NOT NULL
GROUP BY hostid
