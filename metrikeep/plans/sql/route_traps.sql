WITH tokens AS (
    SELECT trap_id, unnest(list_append(regexp_split_to_array(value, '[[:space:]]'), oid)) AS token
    FROM {{trap_varbinds}}
), delivered AS (
    SELECT trap_id, address, hostid FROM {{distinct_traps}} LEFT JOIN mon_hosts ON ip = address
), matched AS (
    SELECT trap_id, hostid, itemid, item_key
    FROM delivered d JOIN mon_items USING (hostid)
    WHERE type = 17 AND snmp_oid <> ''
        AND EXISTS (FROM tokens t WHERE t.trap_id = d.trap_id AND token = snmp_oid)
)
SELECT trap_id, address, hostid, itemid,
    if(hostid IS NULL, NULL, coalesce(item_key, 'snmptrap.fallback')) AS item_key
FROM delivered LEFT JOIN matched USING (trap_id, hostid)
