SELECT series, partition_name, upper_bound, count(*) AS n_rows, expired,
    upper_bound < 1707134400 - 864000 AS cold
FROM {{sample_partitions}}
GROUP BY ALL
