WITH records AS MATERIALIZED {{clean_walk_dumps}}, resolved AS (
    SELECT r.oid, n.oid AS node, module, type
    FROM (SELECT DISTINCT oid, string_split(oid, '.') AS arcs FROM records) r,
        unnest(range(len(arcs) + 1)) l(level)
    JOIN mib_nodes n ON n.oid = array_to_string(arcs[:level], '.')
    QUALIFY level = max(level) OVER (PARTITION BY r.oid)
)
SELECT coalesce(module, '') AS module, count(*) FILTER (n.type <> '') AS n_known,
    count(*) FILTER (coalesce(n.type, '') = '') AS n_unknown,
    count(DISTINCT node) FILTER (n.type <> '') AS n_objects, count(DISTINCT ip) AS n_devices
FROM records LEFT JOIN resolved n USING (oid)
GROUP BY ALL
