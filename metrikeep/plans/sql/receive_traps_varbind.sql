WITH varbind_lines AS (
    SELECT trap_id, string_agg(
        concat('  ', oid, repeat(' ', 50 - length(concat(oid))), ' ', value, e'\n'), '' ORDER BY pos
    ) AS varbind_block
    FROM {{translate_varbinds}}
    GROUP BY trap_id
)
SELECT trap_id, address AS host, concat(
    strftime(timezone('Europe/Riga', received_at), '%H:%M:%S %Y/%m/%d'), ' ZBXTRAP ', address,
    e'\nVARBINDS:\n', varbind_block
) AS record
FROM {{trap_senders}} LEFT JOIN varbind_lines USING (trap_id)
