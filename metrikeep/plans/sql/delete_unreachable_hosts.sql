SELECT hostid, host, lastaccess, count(itemid) AS n_items
FROM {{unreachable_hosts}} LEFT JOIN mon_items USING (hostid)
GROUP BY ALL
