SELECT t.id AS tenant_id, d.city, d.address, count(*) AS parcels_count,
       sum(p.declared_value)::DECIMAL(22, 2) AS total_declared_value
FROM parcels p
JOIN tenants t ON t.department_id IN (p.departure_department_id, p.arrival_department_id)
JOIN departments d ON d.id = p.departure_department_id
GROUP BY ALL
