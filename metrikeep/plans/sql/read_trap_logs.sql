WITH files AS (
    SELECT path, kind[6:] AS layout, regexp_extract_all(content, '[^\n]*\n|[^\n]+') AS lines
    FROM spool_files
    WHERE kind IN ('trap_full', 'trap_varbind', 'trap_shell')
), split AS (
    SELECT path, layout, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files
), numbered AS (
    SELECT *,
        if(layout = 'shell', starts_with(line, 'ZBXTRAP '),
            regexp_matches(line, '^\d\d:\d\d:\d\d \d{4}/\d\d/\d\d ZBXTRAP ')) AS is_header,
        count(*) FILTER (is_header) OVER (PARTITION BY path ORDER BY line_no) AS record_no
    FROM split
), records AS (
    SELECT path, record_no, layout, rtrim(arg_min(line, line_no), e'\n') AS header,
        coalesce(string_agg(line, '' ORDER BY line_no) FILTER (NOT is_header), '') AS body,
        try_strptime(left(header, 19), '%H:%M:%S %Y/%m/%d') AS local
    FROM numbered
    WHERE record_no > 0
    GROUP BY path, record_no, layout
)
-- Around a clock change, the offset of an hour earlier is the one that counts.
SELECT path, record_no, layout,
    epoch(if(
        timezone('Europe/Riga', timezone('Europe/Riga', local) - INTERVAL 1 HOUR) = local,
        timezone('Europe/Riga', local) - INTERVAL 1 HOUR, timezone('Europe/Riga', local)
    ))::BIGINT AS clock,
    header[if(layout = 'shell', 9, 29):] AS host, body
FROM records
