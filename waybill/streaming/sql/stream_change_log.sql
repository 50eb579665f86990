SELECT * FROM {{audit_change_log}}
