SELECT id, tracking_number, sender_client_id, recipient_client_id,
       if(touched, p.arrival_department_id, p.departure_department_id) AS departure_department_id,
       if(touched, p.departure_department_id, p.arrival_department_id) AS arrival_department_id,
       weight_kg, declared_value, created_at, touched
FROM (
    SELECT *, (arrival_department_id = 5 AND expected_delivery_period.hi >= '2025-06-01') IS TRUE
                  AS touched
    FROM parcels
) p
