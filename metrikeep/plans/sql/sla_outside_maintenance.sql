WITH cells AS (
    SELECT DISTINCT serviceid, from_s, to_s
    FROM mon_triggers, admin_requests
    WHERE serviceid IS NOT NULL AND action = 'sla' AND from_s < to_s
), seconds AS (
    SELECT c.*, unplanned, least(till, to_s) - greatest(since, from_s) AS n
    FROM cells c
    LEFT JOIN {{service_downtime}} d ON d.serviceid = c.serviceid AND since < to_s AND till > from_s
)
SELECT serviceid, from_s, to_s,
    coalesce(sum(n) FILTER (unplanned), 0)::BIGINT AS unplanned_s,
    coalesce(sum(n) FILTER (NOT unplanned), 0)::BIGINT AS excused_s,
    100 * (to_s - from_s - unplanned_s) / (to_s - from_s) AS sla
FROM seconds
GROUP BY serviceid, from_s, to_s
