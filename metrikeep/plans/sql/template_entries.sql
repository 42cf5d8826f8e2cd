-- What each valid request's template holds.
WITH nodes AS MATERIALIZED {{node_facts}}, cells AS MATERIALIZED {{table_cells}}, selected AS (
    SELECT requestid, oid AS source, node_class, application
    FROM {{validate_template_requests}} JOIN {{walks_from_every_node}} USING (root_oid)
    WHERE verdict = 'ok'
)
SELECT requestid, 'item' AS kind, module || '.' || label AS item_key, application, valuemap
FROM selected JOIN nodes ON oid = source
WHERE node_class = 'scalar'
UNION ALL
SELECT requestid, 'item', 'snmptrap["\s' || replace(oid, '.', '\.') || '\s"]', application, NULL
FROM selected JOIN (SELECT oid, unnest([oid, parent_oid]) AS source FROM nodes) USING (source)
WHERE node_class = 'trap'
UNION ALL
SELECT requestid, 'rule', min(rule_key), NULL, NULL
FROM selected JOIN cells ON table_oid = source
GROUP BY requestid, source
UNION ALL
SELECT requestid, 'prototype', label || '[' || macro || ']', application, valuemap
FROM selected JOIN cells ON table_oid = source
WHERE usable
