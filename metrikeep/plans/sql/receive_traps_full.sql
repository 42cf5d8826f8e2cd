WITH pdu_lines AS (
    SELECT trap_id, string_agg(
        concat('  ', pdu_key, repeat(' ', 30 - length(pdu_key)), ' ', pdu_value, e'\n'),
        '' ORDER BY pdu_key
    ) AS pdu_block
    FROM {{normalize_traps}}
    GROUP BY trap_id
), varbind_lines AS (
    SELECT trap_id, string_agg(concat(
        '  ', oid, repeat(' ', 30 - length(concat(oid))),
        ' type=', type, repeat(' ', 2 - length(concat(type))), ' value=', value, e'\n'
    ), '' ORDER BY pos) AS varbind_block
    FROM {{trap_varbinds}}
    GROUP BY trap_id
)
SELECT trap_id, address AS host, concat(
    strftime(timezone('Europe/Riga', received_at), '%H:%M:%S %Y/%m/%d'), ' ZBXTRAP ', address,
    e'\nPDU INFO:\n', pdu_block, e'VARBINDS:\n', varbind_block
) AS record
FROM {{trap_senders}} LEFT JOIN pdu_lines USING (trap_id) LEFT JOIN varbind_lines USING (trap_id)
