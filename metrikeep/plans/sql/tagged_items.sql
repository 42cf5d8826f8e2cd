SELECT itemid, hostid, host, name
FROM mon_items i JOIN mon_hosts h USING (hostid)
WHERE i.status = 0 AND flags IN (0, 4) AND list_contains(applications, 'DR') AND h.status = 0
