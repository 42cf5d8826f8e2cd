-- The stretches between any two moments at which something changes, if a problem covers them.
WITH outages AS (
    SELECT serviceid, hostid, clock AS since, coalesce(r_clock, 1::BIGINT << 62) AS till
    FROM {{problems}} JOIN mon_triggers USING (triggerid)
    WHERE serviceid IS NOT NULL
), periods AS (
    SELECT hostid, active_since AS since, active_since + 3600 AS till FROM {{create_maintenance}}
), moments AS (
    SELECT serviceid, unnest([since, till]) AS moment FROM outages
    UNION
    SELECT serviceid, unnest([since, till]) FROM periods JOIN mon_triggers USING (hostid)
), stretches AS (
    SELECT serviceid, moment AS since,
        lead(moment) OVER (PARTITION BY serviceid ORDER BY moment) AS till
    FROM moments
), covered AS (
    SELECT DISTINCT s.*, hostid
    FROM stretches s
    JOIN outages o ON o.serviceid = s.serviceid AND o.since <= s.since AND s.since < o.till
)
SELECT serviceid, c.since, c.till, bool_or(p.hostid IS NULL) AS unplanned
FROM covered c
LEFT JOIN periods p ON p.hostid = c.hostid AND p.since <= c.since AND c.since < p.till
GROUP BY ALL
