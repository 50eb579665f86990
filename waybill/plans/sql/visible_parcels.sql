SELECT p.* EXCLUDE (expected_delivery_period, tags)
FROM parcels p
JOIN tenants t ON t.department_id IN (p.departure_department_id, p.arrival_department_id)
WHERE t.id = 1
