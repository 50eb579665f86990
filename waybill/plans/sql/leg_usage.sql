SELECT *, (
    SELECT count(*)
    FROM parcels p
    WHERE p.departure_department_id = leg.departure_department_id
      AND p.arrival_department_id = leg.arrival_department_id
      AND created_at >= '2026-02-01' AND created_at < '2026-03-01'
) AS orders_count
FROM route_segments leg
