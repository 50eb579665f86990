WITH judged AS (
    SELECT d.id AS department_id, concat_ws(', ', d.city, d.address) AS name,
           CASE WHEN length(name) > 255 THEN 'too_long'
                WHEN name IN (SELECT segment_name FROM tenants)
                  OR d.id > min(d.id) OVER (PARTITION BY name) THEN 'duplicate_key'
           END AS reason
    FROM departments d ANTI JOIN tenants t ON t.department_id = d.id
)
SELECT department_id, name AS segment_name, reason,
       CASE WHEN reason IS NULL THEN
           (SELECT coalesce(max(id), 0) FROM tenants)
               + row_number() OVER (PARTITION BY reason ORDER BY department_id)
       END AS tenant_id
FROM judged
