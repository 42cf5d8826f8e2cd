-- Each node with itself and every node above it, and the steps up to that.
WITH RECURSIVE chain(oid, ancestor, next, steps) AS (
    SELECT oid, oid, parent_oid, 0 FROM mib_nodes
    UNION ALL
    SELECT c.oid, n.oid, n.parent_oid, steps + 1 FROM chain c JOIN mib_nodes n ON n.oid = c.next
)
SELECT oid, ancestor, steps FROM chain
