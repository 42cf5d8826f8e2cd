SELECT h.hostid, h.host, count(t.itemid) AS n_tagged,
    count(t.itemid) FILTER (coalesce(value_text, '') = '') AS n_missing,
    count(t.itemid) FILTER (value_text <> '' AND 1707134400 - clock > 604800) AS n_stale,
    CASE WHEN n_tagged = 0 THEN 'untagged' WHEN n_missing > 0 THEN 'incomplete'
        WHEN n_stale > 0 THEN 'stale' ELSE 'ready' END AS state
FROM mon_hosts h
LEFT JOIN {{tagged_items}} t ON t.hostid = h.hostid
LEFT JOIN {{latest_values}} v ON v.itemid = t.itemid AND series = 'history_text'
WHERE h.status = 0
GROUP BY h.hostid, h.host
