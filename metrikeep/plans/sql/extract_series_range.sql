SELECT itemid, clock, seq, value_uint AS value
FROM mon_samples
WHERE series = 'history_uint' AND clock >= 1706529600 AND clock < 1707134400
