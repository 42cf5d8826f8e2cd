WITH RECURSIVE tables AS MATERIALIZED (
    SELECT table_oid, table_label, row_label, rule_key,
        concat('discovery[', string_agg('{#SNMPVALUE},' || oid || ',', '' ORDER BY arcs)
            FILTER (usable AND ends_with(label, 'Descr'))) AS opening,
        coalesce(list(
            '{#' || translate(label, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                || '},' || oid || ',' ORDER BY arcs
        ) FILTER (usable), []) AS entries
    FROM {{table_cells}}
    WHERE table_oid IN (SELECT oid FROM {{walks_from_every_node}} WHERE from_top)
    GROUP BY ALL
), packed(table_oid, text, rest, n_skipped) AS (
    SELECT table_oid, opening, entries, 0::BIGINT FROM tables
    UNION ALL
    SELECT table_oid, if(length(text || rest[1]) <= 255, text || rest[1], text), rest[2:],
        n_skipped + (length(text || rest[1]) > 255)::INT
    FROM packed
    WHERE len(rest) > 0
)
SELECT table_oid, row_label || ' Discovery' AS name, rule_key AS item_key,
    left(text, -1) || ']' AS expression, n_skipped,
    NOT (contains(table_label, 'Table') AND contains(row_label, 'Entry')) AS bad_names,
    3600 AS delay, 30 AS lifetime
FROM tables JOIN packed USING (table_oid)
WHERE len(rest) = 0
