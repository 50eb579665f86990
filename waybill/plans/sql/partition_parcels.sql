SELECT * EXCLUDE (expected_delivery_period, tags),
       CASE WHEN created_at < '2026-02-01' THEN 'archive'
            WHEN created_at < '2026-03-01' THEN 'current'
       END AS partition_name,
       if(partition_name IS NULL, 'no_partition', NULL) AS reason
FROM parcels
