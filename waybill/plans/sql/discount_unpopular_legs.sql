SELECT id, departure_department_id, arrival_department_id, orders_count,
       if(row_number() OVER (ORDER BY orders_count, id) <= 3, 15, discount_rate)::DECIMAL(5, 2)
           AS discount_rate
FROM {{leg_usage}}
