SELECT id, client_name, average_order_value
FROM {{client_aov}}
ORDER BY average_order_value DESC, id
LIMIT 5
