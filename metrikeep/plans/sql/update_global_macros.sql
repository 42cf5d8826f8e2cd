SELECT globalmacroid, m.macro, m.value AS old_value,
    coalesce(arg_max(r.value, r.requestid), m.value) AS value,
    count(r.requestid) AS n_updates, max(r.requestid) AS requestid
FROM global_macros m
LEFT JOIN admin_requests r ON action = 'macro' AND r.macro = m.macro AND r.value IS NOT NULL
GROUP BY globalmacroid, m.macro, m.value
