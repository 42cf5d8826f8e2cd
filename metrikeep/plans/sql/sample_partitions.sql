-- Every sample row with its partition.
WITH dated AS (
    SELECT *, starts_with(series, 'trends') AS monthly,
        timezone('Europe/Riga', to_timestamp(clock)) AS local
    FROM mon_samples
)
SELECT *, if(monthly, strftime(local, 'p%Y_%m'), strftime(local, 'p%Y_%m_%d')) AS partition_name,
    epoch(timezone('Europe/Riga', if(
        monthly, date_trunc('month', local) + INTERVAL 1 MONTH, local::DATE + INTERVAL 1 DAY
    )))::BIGINT AS upper_bound,
    upper_bound <= if(monthly, 1675202400, 1699308000) AS expired
FROM dated
