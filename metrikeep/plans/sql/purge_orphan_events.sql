SELECT eventid, source, object, objectid, clock,
    if(object = 4, 'orphan_item', 'orphan_trigger') AS reason
FROM mon_events
WHERE objectid IS NOT NULL AND (
    (source = 3 AND object = 4 AND objectid NOT IN (SELECT itemid FROM mon_items))
    OR (source IN (0, 3) AND object = 0 AND objectid NOT IN (SELECT triggerid FROM mon_triggers))
)
