SELECT sender_client_id AS id, max(created_at) AS last_order
FROM parcels
WHERE created_at < '2026-02-01' AND sender_client_id NOT IN {{active_senders}}
GROUP BY sender_client_id
