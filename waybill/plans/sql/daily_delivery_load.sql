WITH parcel_days AS (
    SELECT *, unnest(generate_series(
        expected_delivery_period.lo, expected_delivery_period.hi, INTERVAL 1 DAY
    ))::DATE AS day
    FROM parcels
)
SELECT arrival_department_id, day, count(*) AS parcels_due,
       sum(weight_kg)::DECIMAL(20, 3) AS weight_due_kg,
       count(*) FILTER (list_contains(tags, 'fragile')) AS fragile_due
FROM parcel_days
GROUP BY ALL
