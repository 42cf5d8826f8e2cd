WITH usage AS (
    SELECT series, itemid, count(*) AS n_rows,
        coalesce(sum(strlen(value_text)), 0)::BIGINT AS text_bytes
    FROM mon_samples
    GROUP BY series, itemid
)
SELECT series,
    row_number() OVER (PARTITION BY series ORDER BY n_rows DESC, itemid)::INT AS position,
    itemid, name AS item_name, host, n_rows, text_bytes,
    n_rows / sum(n_rows) OVER (PARTITION BY series) AS share
FROM usage LEFT JOIN mon_items USING (itemid) LEFT JOIN mon_hosts USING (hostid)
QUALIFY position <= 20
