-- Each node with what follows from it alone. The pattern splits the bytes of the description into
-- the longest pieces that start a UTF-8 character; those that are not a whole one become U+FFFD.
WITH decoded AS (
    SELECT * EXCLUDE (description), coalesce(try(decode(description)), array_to_string([
        coalesce(try(decode(unhex(piece))), chr(65533))
        FOR piece IN regexp_extract_all(hex(description),
            '(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB]|ED[89]|E[1-9ABCEF][89AB]).(?:[89AB].)?'
            || '|(?:F0[9AB]|F48|F[123][89AB]).(?:[89AB].){0,2}|..')
    ], ''), '') AS text
    FROM mib_nodes
)
SELECT *, string_split(oid[2:], '.')::HUGEINT[] AS arcs,
    regexp_replace(
        replace(regexp_replace(text, '^[[:space:]]+|[[:space:]]+$', '', 'g'), e'\n', ''),
        '[[:space:]]{2,}', ' ', 'g'
    ) AS description,
    CASE
        WHEN type IN ('COUNTER', 'COUNTER32', 'COUNTER64', 'GAUGE', 'GAUGE32', 'TICKS',
            'UNSIGNED32') THEN 3
        WHEN type IN ('INTEGER', 'INTEGER32') THEN 0
        WHEN type IN ('BITS', 'IPADDR', 'NETADDR', 'NETADDDR', 'OBJECTID', 'OCTETSTR', 'OPAQUE')
            THEN 4
    END AS value_type,
    module || '::' || label AS full_name,
    CASE WHEN cardinality(enums) > 0 THEN
        if(length(full_name) > 64, left(full_name, 61) || '...', full_name)
    END AS valuemap
FROM decoded
