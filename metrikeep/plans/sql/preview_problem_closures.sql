SELECT requestid, eventid, triggerid, p.clock,
    row_number() OVER (PARTITION BY requestid ORDER BY eventid) AS position
FROM admin_requests r JOIN {{problems}} p USING (triggerid)
WHERE action = 'close' AND r_clock IS NULL AND (time_till IS NULL OR p.clock <= time_till)
QUALIFY max_problems IS NULL OR position <= max_problems
