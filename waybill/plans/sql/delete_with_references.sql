WITH keys AS (
    SELECT DISTINCT table_name,
           CASE table_name WHEN 'parcels' THEN old_parcel.id
                           WHEN 'postal_clients' THEN old_client.id
                           WHEN 'employees' THEN old_employee.id
           END AS id
    FROM row_changes
    WHERE operation = 'DELETE' AND id IS NOT NULL
),
gone AS (SELECT id FROM keys WHERE table_name = 'parcels'),
stored (table_name, id, is_stored) AS (
    SELECT 'parcels', id, true FROM parcels
    UNION ALL SELECT 'postal_clients', id, true FROM postal_clients
    UNION ALL SELECT 'employees', id, true FROM employees
),
needed (table_name, id, is_needed) AS (
    SELECT 'postal_clients', unnest([sender_client_id, recipient_client_id]), true
    FROM parcels ANTI JOIN gone USING (id)
    UNION
    SELECT 'employees', employee_id, true
    FROM parcel_movements ANTI JOIN gone ON gone.id = parcel_id
)
SELECT table_name, id,
       CASE WHEN is_stored IS NULL THEN 'not_found' WHEN is_needed THEN 'blocked' ELSE 'deleted' END
           AS outcome,
       (SELECT count(*) FROM parcel_movements WHERE table_name = 'parcels' AND parcel_id = keys.id)
           AS cascaded_movements
FROM keys LEFT JOIN stored USING (table_name, id) LEFT JOIN needed USING (table_name, id)
