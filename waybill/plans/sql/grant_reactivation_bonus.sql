SELECT id, if(last_order IS NULL, 0, 500)::DECIMAL(10, 2) AS reactivation_bonus_rub
FROM postal_clients LEFT JOIN {{churned_clients}} USING (id)
