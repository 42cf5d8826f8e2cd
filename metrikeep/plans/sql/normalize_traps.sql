WITH fields AS (
    SELECT trap_id, address, unnest(map_keys(pdu)) AS pdu_key, unnest(map_values(pdu)) AS raw
    FROM {{distinct_traps}}
), checked AS (
    SELECT *, raw IS NOT NULL AND NOT regexp_full_match(hex(raw), '([2-6].|7[^F])*(0A)?') AS is_hex
    FROM fields
)
SELECT trap_id, pdu_key, address, if(is_hex, '0x' || lower(hex(raw)), decode(raw)) AS pdu_value,
    is_hex
FROM checked
