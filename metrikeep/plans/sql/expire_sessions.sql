SELECT row_id AS sessionid, userid, lastaccess
FROM bookkeeping
WHERE tbl = 'sessions' AND lastaccess < 1704456000
