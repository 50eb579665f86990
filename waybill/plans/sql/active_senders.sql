SELECT DISTINCT sender_client_id AS id
FROM parcels
WHERE created_at >= '2026-02-01' AND created_at < '2026-03-01'
