SELECT * EXCLUDE (expected_delivery_period, tags),
       expected_delivery_period.lo AS delivery_lo,
       expected_delivery_period.hi AS delivery_hi,
       tags
FROM parcels
WHERE arrival_department_id = 5
