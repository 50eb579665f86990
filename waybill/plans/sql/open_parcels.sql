SELECT * EXCLUDE (expected_delivery_period, tags)
FROM parcels p
ANTI JOIN parcel_movements m ON m.parcel_id = p.id AND m.status_id BETWEEN 8 AND 10
