WITH changes AS (
    SELECT DISTINCT *, if(operation = 'DELETE', old_parcel.id, new_parcel.id) AS parcel_id
    FROM row_changes
    WHERE table_name = 'parcels' AND operation IN ('INSERT', 'UPDATE', 'DELETE')
)
SELECT parcel_id, count(*) FILTER (operation <> 'DELETE') OVER history AS version, change_id,
       change_time AS valid_from, lead(change_time) OVER history AS valid_to,
       lead(operation) OVER history AS ended_by, user_name AS changed_by,
       new_parcel.weight_kg, new_parcel.declared_value
FROM changes
WHERE parcel_id IS NOT NULL
WINDOW history AS (PARTITION BY parcel_id ORDER BY change_time, change_id)
QUALIFY operation <> 'DELETE'
