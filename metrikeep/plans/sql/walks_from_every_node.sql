-- What the template walk selects from each node as its root.
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT * FROM mib_nodes JOIN {{classify_oids}} USING (oid)
), reached(root_oid, from_top, oid, is_current) AS (
    SELECT oid, NOT EXISTS (FROM mib_nodes p WHERE p.oid = n.parent_oid), oid, is_current
    FROM nodes n
    UNION ALL
    SELECT root_oid, from_top, n.oid, n.is_current
    FROM reached r JOIN nodes n ON n.parent_oid = r.oid
    WHERE NOT r.is_current
)
SELECT root_oid, from_top, n.oid, node_class,
    n.module || '::' || coalesce(p.label, '') AS application
FROM reached JOIN nodes n USING (oid) LEFT JOIN mib_nodes p ON p.oid = n.parent_oid
WHERE node_class <> 'other'
