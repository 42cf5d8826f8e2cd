SELECT itemid, host, clock, seq, value_text
FROM {{tagged_items}} JOIN {{latest_values}} USING (itemid)
WHERE series = 'history_text'
