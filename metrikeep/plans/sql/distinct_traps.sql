SELECT DISTINCT ON (trap_id) * FROM {{trap_senders}}
