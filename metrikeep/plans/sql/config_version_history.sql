WITH texts AS (
    SELECT DISTINCT itemid, clock, seq, value_text
    FROM mon_samples JOIN {{tagged_items}} USING (itemid)
    WHERE series = 'history_text' AND value_text IS NOT NULL
), changes AS (
    SELECT *, value_text IS DISTINCT FROM
        lag(value_text) OVER (PARTITION BY itemid ORDER BY clock, seq) AS changed
    FROM texts
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY itemid ORDER BY clock, seq) AS version
    FROM changes
)
SELECT itemid, version, min(clock) AS valid_from,
    lead(min(clock)) OVER (PARTITION BY itemid ORDER BY version) AS valid_to,
    count(*) AS n_samples, min(value_text) AS value_text
FROM numbered
GROUP BY itemid, version
