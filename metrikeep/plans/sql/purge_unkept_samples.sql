SELECT series, itemid,
    CASE WHEN if(series LIKE 'trends%', trends, history) = '0' THEN 'not_kept'
        WHEN status = 1 THEN 'disabled' END AS reason,
    count(*) AS n_removed
FROM mon_samples JOIN mon_items USING (itemid)
WHERE flags IN (0, 4) AND reason IS NOT NULL
    AND value_type = CASE series WHEN 'trends' THEN 0 WHEN 'history_str' THEN 1
        WHEN 'history_log' THEN 2 WHEN 'trends_uint' THEN 3 WHEN 'history_text' THEN 4 END
GROUP BY ALL
