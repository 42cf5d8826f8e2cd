SELECT hostid, host, lastaccess FROM mon_hosts WHERE available = 2 AND status = 0
