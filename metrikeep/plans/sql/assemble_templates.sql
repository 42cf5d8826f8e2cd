WITH lists AS (
    SELECT requestid,
        list_sort(list_distinct(list(application))) AS applications,
        list(item_key ORDER BY item_key) FILTER (kind = 'item') AS item_keys,
        list(item_key ORDER BY item_key) FILTER (kind = 'rule') AS rule_keys,
        list(item_key ORDER BY item_key) FILTER (kind = 'prototype') AS prototype_keys
    FROM {{template_entries}}
    GROUP BY requestid
)
SELECT requestid, 'Templates' AS group_name, coalesce(applications, []) AS applications,
    coalesce(item_keys, []) AS item_keys, coalesce(rule_keys, []) AS rule_keys,
    coalesce(prototype_keys, []) AS prototype_keys,
    ['{$OID}=' || root_oid, '{$OID_PATH}=' || path, '{$OID_MOD}=' || module, '{$SNMP_PORT}=161']
    || if(item_type = 6,
        ['{$SNMP_USER}=', '{$SNMP_CONTEXT}=', '{$SNMP_AUTHPASS}=', '{$SNMP_PRIVPASS}='],
        ['{$SNMP_COMMUNITY}=public']) AS macros
FROM {{validate_template_requests}}
JOIN mib_nodes ON oid = root_oid
JOIN {{oid_paths}} USING (oid)
LEFT JOIN lists USING (requestid)
WHERE verdict = 'ok'
