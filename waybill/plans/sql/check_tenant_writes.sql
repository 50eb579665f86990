WITH writes AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(trim(tenant_setting, ' '), '[0-9]{1,18}')
               THEN try_cast(tenant_setting AS BIGINT)
           END AS tenant_id
    FROM row_changes
)
SELECT change_id, tenant_id, CASE
    WHEN user_name IN ('auditor', 'app_owner') THEN NULL
    WHEN table_name NOT IN ('parcels', 'parcel_movements') THEN 'read_only'
    WHEN operation IN ('UPDATE', 'DELETE') AND if(
        table_name = 'parcels',
        t.department_id IN (old_parcel.departure_department_id, old_parcel.arrival_department_id),
        old_movement.rls_segment_id = tenant_id
    ) IS NOT TRUE THEN 'not_visible'
    WHEN operation IN ('INSERT', 'UPDATE') AND if(
        table_name = 'parcels',
        t.department_id = new_parcel.departure_department_id,
        new_movement.rls_segment_id = tenant_id
    ) IS NOT TRUE THEN 'check_failed'
END AS reason
FROM writes LEFT JOIN tenants t ON t.id = tenant_id
