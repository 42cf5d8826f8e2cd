SELECT seq, itemid, clock, delta, CASE
    WHEN delta = 0 THEN number
    WHEN delta = 1 AND increase >= 0 AND elapsed > 0 THEN increase / elapsed
    WHEN delta = 2 AND increase >= 0 THEN increase
END AS result
FROM {{sample_increases}} JOIN mon_items USING (itemid)
