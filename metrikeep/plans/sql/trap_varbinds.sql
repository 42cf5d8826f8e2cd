WITH listed AS (
    SELECT trap_id, address, unnest(varbinds) AS varbind, generate_subscripts(varbinds, 1) AS n
    FROM {{distinct_traps}}
)
SELECT trap_id, address, (n - 1)::INT AS pos, varbind.oid, varbind.value, varbind.type FROM listed
