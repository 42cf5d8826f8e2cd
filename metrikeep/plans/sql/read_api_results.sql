WITH responses AS (
    SELECT path, if(json_valid(content), content, '{}') AS body FROM spool_files WHERE kind = 'api'
), lists AS (
    SELECT path, json_extract(body, '$.result[*]') AS entities FROM responses
), listed AS (
    SELECT path, unnest(entities) AS entity, generate_subscripts(entities, 1) - 1 AS pos FROM lists
), typed AS (
    SELECT *, [
        if(regexp_full_match(text, '[0-9]+'), try_cast(text AS BIGINT), NULL)
        FOR text IN json_extract_string(
            entity, ['hostid', 'lastaccess', 'eventid', 'globalmacroid']
        )
    ] AS ids
    FROM listed
)
SELECT path, pos::INT AS pos, ids[1] AS hostid, json_extract_string(entity, 'host') AS host,
    ids[2] AS lastaccess, ids[3] AS eventid, ids[4] AS globalmacroid
FROM typed
