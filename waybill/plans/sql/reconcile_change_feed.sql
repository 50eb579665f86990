-- Every row is compared as JSON, which lets the four tables share one statement.
WITH changes AS (
    SELECT DISTINCT change_id, change_time, table_name, operation,
           CASE table_name WHEN 'parcels' THEN [to_json(old_parcel), to_json(new_parcel)]
                           WHEN 'postal_clients' THEN [to_json(old_client), to_json(new_client)]
                           WHEN 'employees' THEN [to_json(old_employee), to_json(new_employee)]
                           WHEN 'parcel_movements' THEN [to_json(old_movement), to_json(new_movement)]
           END AS images,
           (images[if(operation = 'DELETE', 1, 2)] ->> 'id')::BIGINT AS record_id
    FROM row_changes
    WHERE operation IN ('INSERT', 'UPDATE', 'DELETE') AND record_id IS NOT NULL
),
stored (table_name, record_id, image) AS (
    SELECT 'parcels', id, to_json(t) FROM parcels t
    UNION ALL SELECT 'postal_clients', id, to_json(t) FROM postal_clients t
    UNION ALL SELECT 'employees', id, to_json(t) FROM (SELECT * EXCLUDE (db_roles) FROM employees) t
    UNION ALL SELECT 'parcel_movements', id, to_json(t) FROM parcel_movements t
),
chained AS (
    SELECT *, lag(change_id) OVER one_row AS previous_change_id,
           if(row_number() OVER one_row = 1, image,
              lag(if(operation = 'DELETE', NULL, images[2])) OVER one_row) AS expected
    FROM changes LEFT JOIN stored USING (table_name, record_id)
    WINDOW one_row AS (PARTITION BY table_name, record_id ORDER BY change_time, change_id)
),
compared AS (
    SELECT *, if(operation = 'INSERT' OR expected IS NULL, [], list_sort(list_filter(
        json_keys(expected), lambda field: (expected ->> field) IS DISTINCT FROM (images[1] ->> field)
    ))) AS differing_columns
    FROM chained
)
SELECT change_id, table_name, record_id, previous_change_id,
       CASE WHEN operation = 'INSERT' THEN if(expected IS NULL, NULL, 'already_exists')
            WHEN expected IS NULL THEN 'missing_row'
            WHEN len(differing_columns) > 0 THEN 'stale_image'
       END AS finding,
       differing_columns
FROM compared
