-- Every table with its row and each child of that row; `usable` ones are its columns.
WITH classes AS MATERIALIZED {{classify_oids}}
SELECT t.oid AS table_oid, t.label AS table_label, r.label AS row_label,
    r.module || '.' || r.label AS rule_key, c.*, cc.node_class IN ('scalar', 'trap') AS usable,
    if(bool_or(usable AND ends_with(c.label, 'Descr')) OVER (PARTITION BY t.oid),
        '{#SNMPVALUE}', '{#SNMPINDEX}') AS macro
FROM mib_nodes t
JOIN classes tc ON tc.oid = t.oid AND tc.node_class = 'table'
JOIN mib_nodes r ON r.parent_oid = t.oid
JOIN {{node_facts}} c ON c.parent_oid = r.oid
JOIN classes cc ON cc.oid = c.oid
