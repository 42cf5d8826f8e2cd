SELECT requestid, hostid, clock AS active_since, clock + 86400 AS active_till,
    0 AS timeperiod_type, 3600::BIGINT AS period
FROM admin_requests JOIN mon_hosts USING (host)
WHERE action = 'maintenance'
