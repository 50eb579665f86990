-- Division is done in whole cents, because DuckDB divides decimals in floating point.
WITH dated AS (SELECT date_trunc('month', created_at)::DATE AS month, * FROM parcels),
months AS (
    SELECT month, count(*) AS parcels_count, sum(declared_value)::DECIMAL(22, 2) AS revenue,
           count(DISTINCT sender_client_id) AS active,
           (SELECT count(DISTINCT sender_client_id) FROM parcels) AS everyone
    FROM dated
    GROUP BY month
)
SELECT month, parcels_count, revenue, active AS active_senders,
       (((revenue * 200)::HUGEINT + everyone) // (2 * everyone) * 0.01)::DECIMAL(22, 2) AS arpu,
       (((revenue * 200)::HUGEINT + active) // (2 * active) * 0.01)::DECIMAL(22, 2) AS arppu,
       (SELECT count(*) FROM (
           SELECT sender_client_id FROM dated WHERE dated.month < months.month
           EXCEPT
           SELECT sender_client_id FROM dated WHERE dated.month = months.month
       )) AS churned_senders
FROM months
