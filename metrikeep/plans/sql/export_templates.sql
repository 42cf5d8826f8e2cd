SELECT requestid,
    coalesce(nullif(r.template_name, ''),
        'Template SNMP ' || module || ' - ' || label || if(item_type = 6, ' v3', '')
    ) AS template_name,
    count(*) FILTER (kind = 'item') AS n_items, count(*) FILTER (kind = 'rule') AS n_rules,
    count(*) FILTER (kind = 'prototype') AS n_prototypes,
    count(DISTINCT application) AS n_applications, count(DISTINCT valuemap) AS n_value_maps,
    if(item_type = 6, 8, 5)::BIGINT AS n_macros
FROM {{validate_template_requests}} v
JOIN admin_requests r USING (requestid)
JOIN mib_nodes ON oid = v.root_oid
LEFT JOIN {{template_entries}} USING (requestid)
WHERE verdict = 'ok'
GROUP BY ALL
