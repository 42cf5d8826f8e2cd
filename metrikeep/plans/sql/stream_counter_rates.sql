SELECT seq, itemid, clock, clock - previous_clock AS elapsed_s,
    value_uint < previous_uint AS is_reset,
    if(is_reset, NULL, (value_uint - previous_uint)::DOUBLE / elapsed_s) AS rate
FROM {{accepted_samples}} JOIN mon_items USING (itemid)
WHERE series = 'history_uint' AND delta = 1 AND previous_clock IS NOT NULL
