-- Division is done in whole cents, because DuckDB divides decimals in floating point.
SELECT revenue, senders,
       (((revenue * 200)::HUGEINT + senders) // (2 * senders) * 0.01)::DECIMAL(22, 2) AS arpu
FROM (
    SELECT (sum(declared_value) FILTER (created_at >= '2026-02-01' AND created_at < '2026-03-01'))
               ::DECIMAL(22, 2) AS revenue,
           count(DISTINCT sender_client_id) AS senders
    FROM parcels
)
