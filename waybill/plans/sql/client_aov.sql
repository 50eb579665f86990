-- Division is done in whole cents, because DuckDB divides decimals in floating point.
SELECT c.id, c.first_name || ' ' || c.last_name AS client_name, count(*) AS orders_count,
       (((sum(p.declared_value) * 200)::HUGEINT + count(*)) // (2 * count(*)) * 0.01)
           ::DECIMAL(12, 2) AS average_order_value
FROM parcels p JOIN postal_clients c ON c.id = p.sender_client_id
GROUP BY ALL
