WITH weeks AS (
    SELECT series,
        date_trunc('week', timezone('Europe/Riga', to_timestamp(clock)))::TIMESTAMP AS monday
    FROM mon_samples
    WHERE starts_with(series, 'history')
)
SELECT series, strftime(monday, 'p%Y_%m_w%W') AS partition_name,
    epoch(timezone('Europe/Riga', monday))::BIGINT AS lower_bound,
    epoch(timezone('Europe/Riga', monday + INTERVAL 7 DAY))::BIGINT AS upper_bound,
    count(*) AS n_rows
FROM weeks
GROUP BY ALL
