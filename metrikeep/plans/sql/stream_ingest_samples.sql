SELECT series, partition_name, count(DISTINCT seq) AS n_rows, count(DISTINCT itemid) AS n_items,
    min(clock) AS first_clock, max(clock) AS last_clock
FROM {{sample_partitions}}
GROUP BY series, partition_name
