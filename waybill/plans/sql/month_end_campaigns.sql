WITH best AS (SELECT * FROM postal_clients JOIN {{top_clients_by_revenue}} USING (id))
SELECT 'route_segments' AS table_name, id, 'discount_rate' AS column_name,
       discount_rate::DECIMAL(12, 2) AS old_value, 15::DECIMAL(12, 2) AS new_value
FROM {{least_used_legs}}
UNION ALL
SELECT 'postal_clients', id, 'personal_discount', personal_discount, 20 FROM best
UNION ALL
SELECT 'postal_clients', id, 'reactivation_bonus_rub', 0, 500 FROM {{churned_clients}}
UNION ALL
SELECT 'parcels', id, 'declared_value', declared_value, (declared_value * 0.8)::DECIMAL(12, 2)
FROM {{open_parcels}}
WHERE sender_client_id IN (SELECT id FROM best WHERE personal_discount IS DISTINCT FROM 20)
