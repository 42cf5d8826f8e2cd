WITH spelt AS (
    SELECT oid, type, coalesce(units, '') AS written,
        translate(written, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS low
    FROM mib_nodes
    WHERE type <> ''
), based AS (
    SELECT *, type IN ('COUNTER', 'COUNTER32', 'COUNTER64') AS counts, CASE
        WHEN written = 'seconds' OR low IN
            ('hundreds of seconds', 'milliseconds', 'milli-seconds', 'microseconds') THEN 's'
        WHEN low IN ('octets', 'bytes', 'k-octets', 'kbytes', 'kb') THEN 'B'
        WHEN low IN ('bits per second', 'kbps', 'kilobits per second') THEN 'b'
        WHEN low = 'percent' THEN '%'
        WHEN ends_with(low, '/s') THEN left(written, -2) || '/sec'
        ELSE written
    END AS base
    FROM spelt
)
SELECT oid,
    CASE WHEN type = 'TICKS' THEN 'uptime' WHEN NOT counts THEN base WHEN base = 's' THEN '/sec'
        WHEN base IN ('b', 'B') THEN base || 'ps' ELSE base || '/sec' END AS units,
    CASE WHEN type = 'TICKS' THEN '.01' WHEN low = 'hundreds of seconds' THEN '100'
        WHEN low = 'microseconds' THEN '.000001'
        WHEN low IN ('milliseconds', 'milli-seconds', 'k-octets', 'kbytes', 'kb', 'kbps',
            'kilobits per second') THEN '.001'
        ELSE '1' END AS formula,
    (formula <> '1')::INT AS multiplier, counts::INT AS delta
FROM based
