WITH winners AS (
    SELECT valuemap, oid, enums
    FROM {{node_facts}}
    WHERE access IN ('ReadOnly', 'ReadWrite') AND status <> 'Obsolete' AND type <> ''
        AND valuemap IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY valuemap ORDER BY arcs DESC) = 1
)
SELECT valuemap AS name, unnest(map_keys(enums)) AS newvalue,
    unnest(map_values(enums)) AS value, oid
FROM winners
