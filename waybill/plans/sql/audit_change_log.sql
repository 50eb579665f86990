-- Decimals go into the JSON as text and are then unquoted, which keeps their trailing zeros.
WITH changes AS (
    SELECT DISTINCT * FROM row_changes
    WHERE operation IN ('UPDATE', 'DELETE')
      AND table_name IN ('parcels', 'postal_clients', 'employees')
),
sides (change_id, table_name, is_new, parcel, client, employee) AS (
    SELECT change_id, table_name, false, old_parcel, old_client, old_employee FROM changes
    UNION ALL
    SELECT change_id, table_name, true, new_parcel, new_client, new_employee FROM changes
    WHERE operation = 'UPDATE'
),
images AS (
    SELECT change_id, is_new, regexp_replace(CASE
        WHEN table_name = 'parcels' AND parcel IS NOT NULL THEN to_json(struct_update(
            parcel, weight_kg := parcel.weight_kg::VARCHAR,
            declared_value := parcel.declared_value::VARCHAR,
            created_at := strftime(parcel.created_at, '%Y-%m-%dT%H:%M:%S.%f')
        ))
        WHEN table_name = 'postal_clients' AND client IS NOT NULL THEN to_json(struct_update(
            client, phone := '***MASKED***', address := '***MASKED***',
            personal_discount := client.personal_discount::VARCHAR
        ))
        WHEN table_name = 'employees' AND employee IS NOT NULL
            THEN json_merge_patch(to_json(employee), '{"password_hash": null}')
    END, '("weight_kg":|"declared_value":|"personal_discount":)"([^"]*)"', '\1\2', 'g') AS data
    FROM sides
)
SELECT c.change_id AS log_id, 'app' AS table_schema, table_name,
       if(operation = 'DELETE', earlier.data, later.data) ->> 'id' AS record_id,
       operation, user_name AS changed_by, change_time,
       earlier.data AS old_data, later.data AS new_data
FROM changes c
JOIN images earlier ON earlier.change_id = c.change_id AND NOT earlier.is_new
LEFT JOIN images later ON later.change_id = c.change_id AND later.is_new
