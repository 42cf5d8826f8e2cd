SELECT serviceid, from_s, to_s, unplanned_s + excused_s AS problem_s,
    to_s - from_s - problem_s AS ok_s, 100 * ok_s / (to_s - from_s) AS sla
FROM {{sla_outside_maintenance}}
