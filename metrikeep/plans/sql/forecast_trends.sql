SELECT series, itemid, count(*) AS n, regr_intercept(number, clock - 1707134400) AS fitted_now,
    regr_intercept(number, clock - 1707134400 - 2592000) AS forecast_30d
FROM {{numeric_samples}}
WHERE starts_with(series, 'trends')
GROUP BY series, itemid
HAVING count(DISTINCT clock) >= 10
