SELECT series, itemid, count(*) AS n_removed, min(clock) AS first_clock, max(clock) AS last_clock
FROM mon_samples
WHERE itemid NOT IN (SELECT itemid FROM mon_items)
GROUP BY series, itemid
