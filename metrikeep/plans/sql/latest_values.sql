SELECT series, itemid, clock, seq, value_float, value_uint, value_text
FROM mon_samples
QUALIFY row_number() OVER (PARTITION BY series, itemid ORDER BY clock DESC, seq DESC) = 1
