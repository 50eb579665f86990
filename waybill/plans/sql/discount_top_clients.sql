SELECT c.id,
       (SELECT sum(declared_value)::DECIMAL(22, 2) FROM parcels
        WHERE sender_client_id = c.id AND created_at >= '2026-02-01' AND created_at < '2026-03-01'
       ) AS period_revenue,
       if(best.id IS NULL, c.personal_discount, 20)::DECIMAL(5, 2) AS personal_discount
FROM postal_clients c LEFT JOIN {{top_clients_by_revenue}} best ON best.id = c.id
