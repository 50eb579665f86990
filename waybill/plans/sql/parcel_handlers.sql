SELECT m.id AS movement_id, m.parcel_id, m.employee_id, e.first_name, e.last_name
FROM parcel_movements m JOIN employees e ON e.id = m.employee_id
