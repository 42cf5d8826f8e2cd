SELECT if(value_type = 4, 'history_text', 'history_str') AS series, itemid
FROM mon_items JOIN mon_hosts h USING (hostid)
WHERE value_type IN (1, 4) AND flags IN (0, 4) AND h.status IN (0, 1)
