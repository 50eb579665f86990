SELECT parcel_id, id AS movement_id, event_timestamp, status_id,
       CASE WHEN status_id > 0 THEN
           ['registered', 'accepted', 'in_transit', 'sorted', 'arrived', 'with_courier',
            'awaiting_pickup', 'delivered', 'returned', 'lost'][status_id]
       END AS status_name
FROM parcel_movements
QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY event_timestamp DESC, id DESC) = 1
