SELECT a.oid, string_agg(label, '.' ORDER BY steps DESC) AS path, count(*)::INT AS depth,
    arg_max(ancestor, steps) AS top_oid
FROM {{node_ancestors}} a JOIN mib_nodes n ON n.oid = ancestor
GROUP BY a.oid
