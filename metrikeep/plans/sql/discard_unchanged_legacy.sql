SELECT series, itemid, clock, seq, value_text
FROM {{sample_successors}}
WHERE eligible
QUALIFY bool_or(next_text IS NOT NULL AND (value_text IS NULL OR value_text IN ('zero', next_text)))
    OVER (PARTITION BY series, itemid, clock)
