SELECT id, tracking_number,
       expected_delivery_period.lo AS delivery_lo, expected_delivery_period.hi AS delivery_hi
FROM parcels
WHERE DATE '2025-06-01' BETWEEN delivery_lo AND delivery_hi
   OR DATE '2025-06-02' BETWEEN delivery_lo AND delivery_hi
