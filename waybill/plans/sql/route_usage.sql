SELECT departure_department_id, arrival_department_id,
       format('{} ({}) -> {} ({})', a.city, a.address, b.city, b.address) AS service_route,
       count(*) AS total_orders
FROM parcels
JOIN departments a ON a.id = departure_department_id
JOIN departments b ON b.id = arrival_department_id
WHERE created_at >= '2026-02-01' AND created_at < '2026-03-01'
GROUP BY ALL
