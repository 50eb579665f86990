SELECT *
FROM {{route_usage}}
ORDER BY total_orders, departure_department_id, arrival_department_id
LIMIT 3
