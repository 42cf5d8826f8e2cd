WITH varbinds AS MATERIALIZED {{trap_varbinds}}, resolved AS (
    SELECT v.oid, n.oid AS node_oid, enums
    FROM (SELECT DISTINCT oid, string_split(oid, '.') AS arcs FROM varbinds) v,
        unnest(range(len(arcs) + 1)) l(level)
    JOIN mib_nodes n ON n.oid = array_to_string(arcs[:level], '.')
    QUALIFY level = max(level) OVER (PARTITION BY v.oid)
), labelled AS (
    SELECT *, list_min([
        entry.key FOR entry IN map_entries(enums)
        IF entry.value::VARCHAR = regexp_extract(v.value, '^[\w-]+: (.*)$', 1)
    ]) AS label
    FROM varbinds v LEFT JOIN resolved USING (oid)
)
SELECT trap_id, pos, oid, node_oid, label,
    if(label IS NULL, value, value || ' (' || label || ')') AS value
FROM labelled
