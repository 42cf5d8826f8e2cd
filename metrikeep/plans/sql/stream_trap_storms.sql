SELECT address, floor(second / 300)::BIGINT * 300 AS window_start, count(*) AS n_traps,
    coalesce(sum(len(varbinds)), 0)::BIGINT AS n_varbinds
FROM {{distinct_traps}}
GROUP BY address, window_start
HAVING count(*) >= 10
