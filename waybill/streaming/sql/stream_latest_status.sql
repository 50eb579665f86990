SELECT parcel_id, id AS movement_id, event_timestamp, status_id,
       count(*) OVER (PARTITION BY parcel_id) AS scans
FROM parcel_movements
QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY event_timestamp DESC, id DESC) = 1
