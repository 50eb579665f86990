SELECT id, tracking_number, departure_department_id, arrival_department_id, weight_kg, created_at
FROM parcels
WHERE weight_kg <= 10
