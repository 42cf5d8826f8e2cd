WITH counted AS (
    SELECT n.oid, n.type, n.access, count(c.oid) AS n_children,
        coalesce(n.type IN ('NOTIF', 'TRAP') OR n.status <> 'Obsolete', false) AS is_current,
        count(*) FILTER (c.access = 'NoAccess' AND len(c.indexes) > 0) AS n_rows
    FROM mib_nodes n LEFT JOIN mib_nodes c ON c.parent_oid = n.oid
    GROUP BY ALL
)
SELECT oid, is_current, CASE
    WHEN type IN ('NOTIF', 'TRAP') THEN 'trap'
    WHEN is_current AND type <> '' AND access IN ('ReadOnly', 'ReadWrite') THEN 'scalar'
    WHEN is_current AND access = 'NoAccess' AND n_children = 1 AND n_rows = 1 THEN 'table'
    ELSE 'other'
END AS node_class, n_children
FROM counted
