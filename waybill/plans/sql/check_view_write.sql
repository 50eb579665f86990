SELECT DISTINCT change_id,
       old_parcel.weight_kg AS old_weight_kg, new_parcel.weight_kg AS new_weight_kg,
       CASE WHEN operation = 'UPDATE' AND (old_weight_kg <= 10) IS NOT TRUE THEN 'not_in_view'
            WHEN (new_weight_kg <= 10) IS NOT TRUE THEN 'check_failed'
       END AS reason
FROM row_changes
WHERE table_name = 'parcels' AND operation IN ('INSERT', 'UPDATE')
