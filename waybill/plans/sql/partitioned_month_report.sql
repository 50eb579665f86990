-- Within this statement, the five reports see only the parcels that the partitioned copy holds.
WITH parcels AS (FROM main.parcels WHERE created_at < '2026-03-01')
SELECT 'client_ltv' AS report, row_number() OVER (ORDER BY ltv DESC, id) AS position,
       id AS client_id, NULL::BIGINT AS departure_department_id,
       NULL::BIGINT AS arrival_department_id, client_name AS label, ltv AS value
FROM {{client_ltv}}
UNION ALL
SELECT 'top_clients_by_aov', row_number() OVER (ORDER BY average_order_value DESC, id),
       id, NULL, NULL, client_name, average_order_value
FROM {{top_clients_by_aov}}
UNION ALL
SELECT 'least_used_routes',
       row_number() OVER (ORDER BY total_orders, departure_department_id, arrival_department_id),
       NULL, departure_department_id, arrival_department_id, service_route, total_orders
FROM {{least_used_routes}}
UNION ALL SELECT 'arpu', 1, NULL, NULL, NULL, NULL, arpu FROM {{arpu}}
UNION ALL SELECT 'arppu', 1, NULL, NULL, NULL, NULL, arppu FROM {{arppu}}
