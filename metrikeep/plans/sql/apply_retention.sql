SELECT itemid, clock, seq, series, value_float, value_uint, value_text
FROM {{sample_partitions}}
WHERE NOT expired
