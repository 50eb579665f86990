SELECT id, last_name, first_name, login, department_id, segment_id
FROM employees
WHERE segment_id = 1 OR id IN (
    SELECT m.employee_id
    FROM {{visible_movements}} m JOIN {{visible_parcels}} p ON p.id = m.parcel_id
)
