WITH seen AS (
    SELECT t.id AS tenant_id, p.*
    FROM parcels p
    JOIN tenants t ON t.department_id IN (p.departure_department_id, p.arrival_department_id)
),
extracts (tenant_id, table_name, id) AS (
    SELECT rls_segment_id, 'parcel_movements', id FROM parcel_movements
    UNION SELECT tenant_id, 'parcels', id FROM seen
    UNION SELECT tenant_id, 'postal_clients', sender_client_id FROM seen
    UNION SELECT tenant_id, 'postal_clients', recipient_client_id FROM seen
    UNION SELECT segment_id, 'employees', id FROM employees
    UNION SELECT tenant_id, 'employees', employee_id
          FROM seen JOIN parcel_movements ON parcel_id = seen.id AND rls_segment_id = tenant_id
),
folders AS (
    SELECT id AS tenant_id,
           unnest(['parcel_movements', 'parcels', 'postal_clients', 'employees']) AS table_name
    FROM tenants
)
SELECT tenant_id, table_name, count(id) AS row_count, coalesce(sum(id), 0)::DECIMAL(38, 0) AS id_sum
FROM folders LEFT JOIN extracts USING (tenant_id, table_name)
GROUP BY ALL
