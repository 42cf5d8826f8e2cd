WITH wanted AS (
    SELECT eventid, itemid, clock
    FROM {{problems}} JOIN mon_triggers USING (triggerid) JOIN {{tagged_items}} USING (hostid)
), last_of_second AS (
    SELECT itemid, clock, arg_max(value_text, seq) AS value_text
    FROM mon_samples
    WHERE series = 'history_text' AND value_text IS NOT NULL
    GROUP BY itemid, clock
)
SELECT eventid, w.itemid, s.clock AS sample_clock, w.clock - s.clock AS age_s, value_text
FROM wanted w ASOF LEFT JOIN last_of_second s ON s.itemid = w.itemid AND s.clock <= w.clock
