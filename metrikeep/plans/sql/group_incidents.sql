WITH RECURSIVE raised AS (
    SELECT * FROM {{problems}} JOIN mon_triggers USING (triggerid)
), links AS MATERIALIZED (
    SELECT a.eventid AS one, b.eventid AS other
    FROM raised a JOIN raised b USING (hostid)
    WHERE abs(a.clock - b.clock) <= 300
    UNION
    SELECT a.eventid, b.eventid
    FROM raised a JOIN raised b USING (serviceid)
    WHERE abs(a.clock - b.clock) <= 300
), reached(eventid, origin) AS (
    SELECT one, one FROM links GROUP BY one HAVING min(other) = one
    UNION
    SELECT other, origin FROM reached JOIN links ON one = eventid WHERE other > origin
), placed AS (
    SELECT eventid, min(origin) AS incident_id FROM reached GROUP BY eventid
)
SELECT eventid, incident_id, count(*) OVER incident AS n_problems,
    min(clock) OVER incident AS started
FROM placed JOIN raised USING (eventid)
WINDOW incident AS (PARTITION BY incident_id)
