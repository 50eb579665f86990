SELECT p.id AS parcel_id, p.tracking_number,
       coalesce(list(m.status_id ORDER BY m.event_timestamp, m.id) FILTER (m.id IS NOT NULL), [])
           AS status_path,
       min(m.event_timestamp) AS first_scan, max(m.event_timestamp) AS last_scan,
       count(DISTINCT m.employee_id) AS handlers,
       count(*) FILTER (m.status_id BETWEEN 8 AND 10) = 0 AS is_open
FROM parcels p LEFT JOIN parcel_movements m ON m.parcel_id = p.id
GROUP BY ALL
