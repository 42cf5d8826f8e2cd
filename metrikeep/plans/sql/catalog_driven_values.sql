WITH polled AS (
    SELECT itemid, string_split(if(snmp_oid LIKE '.%', snmp_oid, '.' || snmp_oid), '.') AS arcs
    FROM mon_items
    WHERE type IN (1, 4, 6)
), defined AS (
    SELECT itemid, u.*
    FROM polled, unnest(range(len(arcs))) r(n)
    JOIN {{item_units}} u ON u.oid = array_to_string(arcs[:n], '.')
    QUALIFY n = max(n) OVER (PARTITION BY itemid)
), valued AS (
    SELECT itemid, make_timestamp(clock * 1000000)::DATE AS day, units, formula::DOUBLE * CASE
        WHEN delta = 0 THEN number
        WHEN increase >= 0 AND elapsed > 0 THEN increase / elapsed
    END AS value
    FROM {{sample_increases}} JOIN defined USING (itemid)
)
SELECT itemid, day, units, count(*) AS n_values, avg(value) AS value_avg, max(value) AS value_max
FROM valued
WHERE value IS NOT NULL
GROUP BY ALL
