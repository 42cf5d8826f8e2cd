WITH asked AS (
    SELECT requestid, if(root_oid LIKE '.%', root_oid, '.' || root_oid) AS root_oid,
        coalesce(snmp_version, 2) AS version,
        [
            translate(setting, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR setting IN [coalesce(sec_level, 'noAuthNoPriv'), coalesce(auth_protocol, 'md5'),
                coalesce(priv_protocol, 'des')]
        ] AS settings,
        list_position(['noauthnopriv', 'authnopriv', 'authpriv'], settings[1]) - 1 AS level,
        list_position(['md5', 'sha'], settings[2]) - 1 AS auth,
        list_position(['des', 'aes'], settings[3]) - 1 AS priv
    FROM admin_requests
    WHERE action = 'template'
)
SELECT requestid, root_oid,
    CASE WHEN version NOT IN (1, 2, 3) THEN 'bad_version'
        WHEN version = 3 AND level IS NULL THEN 'bad_level'
        WHEN version = 3 AND auth IS NULL THEN 'bad_auth'
        WHEN version = 3 AND priv IS NULL THEN 'bad_privacy'
        WHEN oid IS NULL THEN 'unknown_root' ELSE 'ok' END AS verdict,
    if(verdict = 'ok', [1, 4, 6][version], NULL) AS item_type,
    if(verdict = 'ok', if(version = 3, level, 0), NULL) AS level_code,
    if(verdict = 'ok', if(version = 3, auth, 0), NULL) AS auth_code,
    if(verdict = 'ok', if(version = 3, priv, 0), NULL) AS priv_code
FROM asked LEFT JOIN mib_nodes ON oid = root_oid
