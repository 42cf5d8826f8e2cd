SELECT server, db, tbl, itemid, clock, ns, value
FROM {{permanent_rows}}
WHERE tbl IN ('history_str', 'history_text', 'history_log', 'trends', 'trends_uint')
