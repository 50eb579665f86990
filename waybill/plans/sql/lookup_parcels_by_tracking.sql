SELECT * EXCLUDE (expected_delivery_period, tags)
FROM parcels
WHERE tracking_number IN (SELECT tracking_number FROM status_requests)
