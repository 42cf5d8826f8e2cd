SELECT path,
    coalesce(regexp_extract(array_to_string(
        [line FOR line IN string_split(raw.record, e'\n') IF starts_with(line, 'UDP')], ' '
    ), '\d+\.\d+\.\d+\.\d+'), '') AS host,
    'ZBXTRAP ' || host || e'\n' || raw.record AS record
FROM {{dump_raw_traps}} raw
