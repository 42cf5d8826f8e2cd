SELECT oid || '.0' AS snmp_oid, label AS name, module || '.' || label AS item_key, application,
    value_type, description, 4 AS type, 1 AS status, 60 AS delay, 7 AS history, 365 AS trends
FROM {{walks_from_every_node}} JOIN {{node_facts}} USING (oid)
WHERE from_top AND node_class = 'scalar'
