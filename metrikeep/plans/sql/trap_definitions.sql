WITH nodes AS MATERIALIZED {{node_facts}}, traps AS (
    SELECT oid FROM {{walks_from_every_node}} WHERE from_top AND node_class = 'trap'
), objects AS (
    SELECT * FROM nodes QUALIFY row_number() OVER (PARTITION BY module, label ORDER BY arcs) = 1
), listed AS (
    SELECT oid, module, unnest(varbinds) AS label, generate_subscripts(varbinds, 1) - 1 AS i
    FROM nodes
), notes AS (
    SELECT l.oid, string_agg(concat(i, '. ', l.label,
        if(o.oid IS NULL, e'\n', ''),
        if(o.type <> '', ' (' || o.type || e')\n', ''),
        if(o.text <> '', array_to_string([
            '      ' || ltrim(line, ' ')
            FOR line IN regexp_extract_all(
                regexp_replace(o.text, '[ \t]+', ' ', 'g'), '[^\n]*\n|[^\n]+')
        ], '') || e'\n\n', '')
    ), '' ORDER BY i) AS note
    FROM listed l LEFT JOIN objects o ON o.module = l.module AND o.label = l.label
    GROUP BY l.oid
)
SELECT oid, 'SNMP Trap: ' || full_name AS name,
    'snmptrap["\s' || replace(oid, '.', '\.') || '\s"]' AS item_key,
    concat(description, if(description = '', '', e'\n\n') || e'Varbinds:\n' || note) AS description,
    17 AS type, 2 AS value_type, 0 AS delay
FROM nodes LEFT JOIN notes USING (oid)
WHERE oid IN (FROM traps) OR parent_oid IN (FROM traps)
