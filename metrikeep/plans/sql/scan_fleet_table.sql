SELECT server, db, itemid, clock, ns,
    (CASE WHEN regexp_full_match(value, '[0-9]{1,20}') THEN value END)::DECIMAL(20, 0) AS value
FROM {{permanent_rows}}
WHERE tbl = 'history_uint'
