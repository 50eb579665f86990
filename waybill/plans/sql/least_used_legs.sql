SELECT * FROM {{leg_usage}} ORDER BY orders_count, id LIMIT 3
