-- Every trap row with its sender and second.
SELECT *, epoch_us(received_at) AS micros, floor(epoch_us(received_at) / 1e6)::BIGINT AS second,
    coalesce(
        nullif(regexp_extract(decode(pdu['receivedfrom']), '\[([^\]]*)\]', 1), ''), 'unknown'
    ) AS address
FROM snmp_traps
