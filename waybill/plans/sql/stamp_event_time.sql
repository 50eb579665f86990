WITH written AS (
    SELECT new_movement.* REPLACE (change_time AS event_timestamp)
    FROM row_changes
    WHERE table_name = 'parcel_movements' AND operation IN ('INSERT', 'UPDATE')
      AND new_movement.id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY new_movement.id ORDER BY change_time DESC, change_id DESC
    ) = 1
)
SELECT *, false AS touched FROM parcel_movements ANTI JOIN written USING (id)
UNION ALL
SELECT *, true FROM written
