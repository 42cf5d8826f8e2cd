-- Each raw number with its increase over the one before, and the seconds since that.
SELECT *, clock - lag(clock) OVER item AS elapsed, if(
    series = 'history', number - lag(number) OVER item,
    (value_uint - lag(value_uint) OVER item)::DOUBLE
) AS increase
FROM {{numeric_samples}}
WHERE starts_with(series, 'history')
WINDOW item AS (PARTITION BY series, itemid ORDER BY clock, seq)
