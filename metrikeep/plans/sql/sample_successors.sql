-- Every sample row with the value after it. Copies are numbered first, so that they have an order.
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM mon_samples)
SELECT s.*, e.itemid IS NOT NULL AS eligible, lead(value_text) OVER item AS next_text,
    eligible AND lead(seq) OVER item IS NOT NULL
        AND next_text IS NOT DISTINCT FROM value_text AS unchanged
FROM numbered s LEFT JOIN {{eligible_items}} e ON e.series = s.series AND e.itemid = s.itemid
WINDOW item AS (PARTITION BY s.series, s.itemid ORDER BY clock, seq, row_no)
