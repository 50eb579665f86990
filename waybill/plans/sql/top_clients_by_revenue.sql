SELECT sender_client_id AS id, sum(declared_value)::DECIMAL(22, 2) AS period_revenue
FROM parcels
WHERE created_at >= '2026-02-01' AND created_at < '2026-03-01'
GROUP BY sender_client_id
ORDER BY period_revenue DESC, sender_client_id
LIMIT 20
