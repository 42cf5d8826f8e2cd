SELECT DISTINCT seq, itemid, clock, hostid, EXISTS (
    FROM {{create_maintenance}} m
    WHERE m.hostid = i.hostid AND s.clock >= active_since AND s.clock < active_since + 3600
) AS in_maintenance
FROM mon_samples s LEFT JOIN mon_items i USING (itemid)
WHERE starts_with(series, 'history')
