WITH idle AS (
    SELECT id AS department_id,
           (SELECT count(*) FROM parcels
            WHERE d.id IN (departure_department_id, arrival_department_id)) AS parcel_refs,
           (SELECT count(*) FROM route_segments
            WHERE d.id IN (departure_department_id, arrival_department_id)) AS leg_refs,
           (SELECT count(*) FROM employees e WHERE e.department_id = d.id) AS employee_refs,
           (SELECT count(*) FROM tenants t WHERE t.department_id = d.id) AS linked
    FROM departments d
    WHERE id NOT IN (
        SELECT unnest([departure_department_id, arrival_department_id]) FROM parcels
        WHERE created_at >= '2026-02-01' AND created_at < '2026-03-01'
    )
)
SELECT * EXCLUDE (linked),
       if(parcel_refs + leg_refs + employee_refs > 0, 'blocked', 'deleted') AS outcome,
       if(outcome = 'deleted', linked, 0) AS tenants_unlinked
FROM idle
