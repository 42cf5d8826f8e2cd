WITH discovered AS (
    SELECT hostid, snmp_oid, item_key
    FROM {{discover_instances}} JOIN mon_hosts USING (ip)
    WHERE status = 0
), existing AS (
    SELECT hostid, if(snmp_oid LIKE '.%', snmp_oid, '.' || snmp_oid) AS snmp_oid,
        min(itemid) AS itemid, arg_min(item_key, itemid) AS item_key
    FROM mon_items
    WHERE flags = 4 AND type IN (1, 4, 6) AND snmp_oid IS NOT NULL
        AND hostid IN (SELECT hostid FROM discovered)
    GROUP BY ALL
)
SELECT hostid, snmp_oid,
    CASE WHEN itemid IS NULL THEN 'create' WHEN d.item_key IS NULL THEN 'lost' ELSE 'keep' END
        AS action,
    itemid, coalesce(d.item_key, e.item_key) AS item_key
FROM discovered d FULL JOIN existing e USING (hostid, snmp_oid)
