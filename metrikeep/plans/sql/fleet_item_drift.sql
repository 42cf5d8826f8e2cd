WITH permanent AS {{permanent_rows}}, servers AS (
    SELECT db, list(DISTINCT server) AS everywhere FROM permanent GROUP BY db
), items AS (
    SELECT db, itemid, list(DISTINCT server) AS present,
        count(DISTINCT (name, status)) AS n_variants
    FROM permanent
    WHERE tbl = 'items' AND itemid IS NOT NULL
    GROUP BY db, itemid
)
SELECT db, itemid, len(everywhere) AS n_servers, len(present) AS n_present, n_variants,
    list_sort([name FOR name IN everywhere IF NOT list_contains(present, name)]) AS missing_on
FROM items JOIN servers USING (db)
WHERE n_servers > 1 AND (n_present < n_servers OR n_variants > 1)
