SELECT eventid, objectid AS triggerid, clock, r_clock
FROM mon_events
WHERE source = 0 AND object = 0 AND value = 1
