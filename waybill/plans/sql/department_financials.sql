SELECT concat_ws(', ', d.city, d.address) AS department_name, count(*) AS parcels_count,
       sum(p.declared_value)::DECIMAL(22, 2) AS total_declared_value
FROM parcels p JOIN departments d ON d.id = p.departure_department_id
GROUP BY d.city, d.address
