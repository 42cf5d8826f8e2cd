WITH selected AS (
    SELECT eventid, min(requestid) AS requestid
    FROM {{preview_problem_closures}} JOIN admin_requests USING (requestid)
    WHERE confirmed
    GROUP BY eventid
)
SELECT eventid, objectid, clock, if(requestid IS NULL, r_clock, 1707134400) AS r_clock,
    if(requestid IS NULL, acknowledged, 1) AS acknowledged,
    if(requestid IS NULL, NULL, 1) AS ack_action,
    if(requestid IS NULL, NULL, 'Problem resolved.') AS message, requestid
FROM mon_events LEFT JOIN selected USING (eventid)
WHERE source = 0 AND object = 0 AND value = 1
