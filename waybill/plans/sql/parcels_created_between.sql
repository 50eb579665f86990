SELECT * EXCLUDE (expected_delivery_period, tags),
       expected_delivery_period.lo AS delivery_lo,
       expected_delivery_period.hi AS delivery_hi,
       tags
FROM parcels
WHERE created_at BETWEEN '2025-01-01 00:00' AND '2025-01-05 00:00'
