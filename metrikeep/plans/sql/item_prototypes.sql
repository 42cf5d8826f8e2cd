SELECT c.oid AS column_oid, table_oid, label || ' for ' || macro AS name,
    label || '[' || macro || ']' AS item_key, c.oid || '.{#SNMPINDEX}' AS snmp_oid, application,
    value_type, u.units, formula, delta, valuemap
FROM {{table_cells}} c
JOIN {{walks_from_every_node}} w ON w.oid = table_oid AND from_top
JOIN {{item_units}} u ON u.oid = c.oid
WHERE usable
