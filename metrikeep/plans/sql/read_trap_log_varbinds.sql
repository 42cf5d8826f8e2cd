WITH records AS (
    SELECT path, record_no, layout,
        string_split(if(ends_with(body, e'\n'), left(body, -1), body), e'\n') AS body_lines,
        body_lines[list_position(body_lines, 'VARBINDS:') + 1:] AS lines
    FROM {{read_trap_logs}}
    WHERE layout <> 'shell'
), split AS (
    SELECT path, record_no, layout, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM records
), numbered AS (
    SELECT *, count(*) FILTER (starts_with(line, '  '))
        OVER (PARTITION BY path, record_no ORDER BY line_no) AS entry_no
    FROM split
), entries AS (
    SELECT path, record_no, layout, entry_no, string_agg(line, e'\n' ORDER BY line_no) AS text,
        if(layout = 'full',
            regexp_extract(arg_min(line, line_no), '^  [^ ]+ +type=\d{1,3} +value='),
            regexp_extract(arg_min(line, line_no), '^  [^ ]+ +')) AS lead_in
    FROM numbered
    GROUP BY path, record_no, layout, entry_no
)
SELECT path, record_no,
    (row_number() OVER (PARTITION BY path, record_no ORDER BY entry_no) - 1)::INT AS pos,
    split_part(lead_in, ' ', 3) AS oid,
    if(layout = 'full', regexp_extract(lead_in, ' type=(\d+) +value=$', 1), NULL)::INT AS type,
    text[length(lead_in) + 1:] AS value
FROM entries
WHERE lead_in <> ''
