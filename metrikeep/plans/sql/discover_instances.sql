WITH answers AS MATERIALIZED (
    SELECT ip, oid, value, string_split(oid, '.') AS arcs
    FROM {{clean_walk_dumps}} JOIN spool_files USING (path)
    WHERE ip IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY ip ORDER BY modified_at DESC, path DESC) = 1
        AND line_no = max(line_no) OVER (PARTITION BY path, oid)
), prototypes AS MATERIALIZED {{item_prototypes}}, descriptions AS (
    SELECT table_oid, arg_min(oid, split_part(oid, '.', -1)::HUGEINT) AS descr_oid
    FROM prototypes JOIN mib_nodes ON oid = column_oid
    WHERE ends_with(label, 'Descr')
    GROUP BY table_oid
), cells AS (
    SELECT ip, oid, value, table_oid, name, item_key, descr_oid,
        oid[length(column_oid) + 2:] AS snmp_index
    FROM answers, unnest(range(len(arcs))) r(n)
    JOIN prototypes ON column_oid = array_to_string(arcs[:n], '.')
    LEFT JOIN descriptions USING (table_oid)
)
SELECT c.ip, c.oid AS snmp_oid, table_oid, snmp_index,
    if(descr_oid IS NULL, replace(name, '{#SNMPINDEX}', snmp_index),
        replace(name, '{#SNMPVALUE}', coalesce(d.value, snmp_index))) AS name,
    if(descr_oid IS NULL, replace(item_key, '{#SNMPINDEX}', snmp_index),
        replace(item_key, '{#SNMPVALUE}', coalesce(d.value, snmp_index))) AS item_key,
    c.value
FROM cells c LEFT JOIN answers d ON d.ip = c.ip AND d.oid = descr_oid || '.' || snmp_index
