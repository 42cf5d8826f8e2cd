SELECT eventid, hostid, count(trap_id) AS n_traps,
    last(trap_id ORDER BY micros, trap_id) AS last_trap_id, min(clock - second) AS lead_s
FROM {{problems}}
JOIN mon_triggers USING (triggerid)
LEFT JOIN mon_hosts USING (hostid)
LEFT JOIN {{distinct_traps}} ON address = ip AND second BETWEEN clock - 300 AND clock
GROUP BY eventid, hostid
