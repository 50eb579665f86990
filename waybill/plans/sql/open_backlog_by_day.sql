WITH parcel_days AS (
    SELECT departure_department_id, declared_value,
           (SELECT min(event_timestamp)::DATE FROM parcel_movements
            WHERE parcel_id = p.id AND status_id BETWEEN 8 AND 10) AS closed,
           unnest(generate_series(created_at::DATE, DATE '2026-03-03', INTERVAL 1 DAY))::DATE AS day
    FROM parcels p
)
SELECT departure_department_id, day, count(*) AS open_parcels,
       sum(declared_value)::DECIMAL(22, 2) AS open_value
FROM parcel_days
WHERE day >= '2025-01-01' AND (closed IS NULL OR closed > day)
GROUP BY ALL
