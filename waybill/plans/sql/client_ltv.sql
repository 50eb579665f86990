SELECT c.id, c.first_name || ' ' || c.last_name AS client_name,
       sum(p.declared_value)::DECIMAL(22, 2) AS ltv,
       min(p.created_at) AS first_order, max(p.created_at) AS last_order
FROM parcels p JOIN postal_clients c ON c.id = p.sender_client_id
GROUP BY ALL
ORDER BY ltv DESC, c.id
