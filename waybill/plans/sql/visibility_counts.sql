WITH contexts (context, visible_parcels, visible_employees) AS (
    SELECT tenant_id::VARCHAR,
           max(row_count) FILTER (table_name = 'parcels'),
           max(row_count) FILTER (table_name = 'employees')
    FROM {{tenant_extracts}}
    GROUP BY tenant_id
    UNION ALL SELECT 'auditor', (SELECT count(*) FROM parcels), (SELECT count(*) FROM employees)
    UNION ALL SELECT 'none', 0, 0
)
SELECT context, visible_parcels, (SELECT count(*) FROM parcels) AS total_parcels,
       visible_employees, (SELECT count(*) FROM employees) AS total_employees
FROM contexts
