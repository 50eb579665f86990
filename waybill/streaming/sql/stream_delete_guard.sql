SELECT * FROM {{limit_delete_rate}}
