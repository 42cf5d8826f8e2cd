SELECT seq, series, itemid, clock, value_text, previous_clock
FROM {{accepted_samples}}
WHERE series IN ('history_text', 'history_str')
    AND (previous_clock IS NULL OR previous_text IS DISTINCT FROM value_text)
