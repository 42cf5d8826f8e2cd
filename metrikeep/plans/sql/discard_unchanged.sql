SELECT series, itemid, clock, seq, value_text
FROM {{sample_successors}}
WHERE series IN ('history_text', 'history_str') AND NOT unchanged
