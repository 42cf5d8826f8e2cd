SELECT ancestor AS oid, count(*) AS n_descendants,
    count(*) FILTER (type IN ('NOTIF', 'TRAP')) AS n_traps,
    count(*) FILTER (status = 'Obsolete') AS n_obsolete,
    count(DISTINCT module) AS n_modules, max(steps) AS height
FROM {{node_ancestors}} JOIN mib_nodes USING (oid)
WHERE steps > 0
GROUP BY ancestor
