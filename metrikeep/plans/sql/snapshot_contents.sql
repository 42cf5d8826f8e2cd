-- The manifests of the five profiles, but for the sizes in bytes.
WITH sizes AS (
    SELECT table_name, n_rows, false AS is_series
    FROM {{table_sizes}}
    WHERE table_name <> 'mon_samples'
    UNION ALL
    SELECT name, (SELECT count(*) FROM mon_samples WHERE series = name), true
    FROM unnest(['history', 'history_uint', 'history_str', 'history_log', 'history_text',
        'trends', 'trends_uint']) AS s(name)
)
SELECT profile, table_name,
    profile IN ('schema', 'empty_series') OR (profile = 'config' AND NOT is_series) AS has_schema,
    CASE profile WHEN 'schema' THEN false
        WHEN 'no_raw_numeric' THEN table_name NOT IN ('history', 'history_uint')
        ELSE NOT is_series END AS has_data,
    if(has_data, sizes.n_rows, 0) AS n_rows
FROM sizes,
    unnest(['schema', 'config', 'config_data', 'no_raw_numeric', 'empty_series']) AS p(profile)
WHERE has_schema OR has_data
