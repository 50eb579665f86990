WITH clusters AS MATERIALIZED (FROM {{duplicate_client_clusters}}),
sent AS (
    SELECT sender_client_id AS id, count(*) AS sent, sum(declared_value) AS revenue
    FROM parcels GROUP BY ALL
),
received AS (SELECT recipient_client_id AS id, count(*) AS received FROM parcels GROUP BY ALL)
SELECT cluster_id AS id, count(*) - 1 AS merged_clients,
       coalesce(sum(sent.sent), 0)::BIGINT AS parcels_sent,
       coalesce(sum(received.received), 0)::BIGINT AS parcels_received,
       coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS ltv
FROM clusters LEFT JOIN sent USING (id) LEFT JOIN received USING (id)
GROUP BY cluster_id
