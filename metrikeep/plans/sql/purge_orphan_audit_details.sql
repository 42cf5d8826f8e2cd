SELECT row_id AS detailid, auditid, note
FROM bookkeeping d
WHERE tbl = 'auditlog_details'
    AND NOT EXISTS (FROM bookkeeping a WHERE a.tbl = 'auditlog' AND a.auditid = d.auditid)
