SELECT root_oid, oid, node_class, application
FROM {{walks_from_every_node}}
WHERE root_oid IN (
    SELECT if(root_oid LIKE '.%', root_oid, '.' || root_oid)
    FROM admin_requests
    WHERE action = 'template'
)
