SELECT 'departments' AS table_name, count(*) AS row_count FROM departments
UNION ALL SELECT 'tenants', count(*) FROM tenants
UNION ALL SELECT 'route_segments', count(*) FROM route_segments
UNION ALL SELECT 'employees', count(*) FROM employees
UNION ALL SELECT 'postal_clients', count(*) FROM postal_clients
UNION ALL SELECT 'parcels', count(*) FROM parcels
UNION ALL SELECT 'parcel_movements', count(*) FROM parcel_movements
UNION ALL SELECT 'parcels_archive', count(*) FROM parcels WHERE created_at < '2026-02-01'
UNION ALL SELECT 'parcels_current', count(*) FROM parcels
          WHERE created_at >= '2026-02-01' AND created_at < '2026-03-01'
UNION ALL SELECT 'parcels_refused', count(*) FROM parcels WHERE created_at >= '2026-03-01'
UNION ALL SELECT 'row_change_log', 0
UNION ALL SELECT 'row_change_log_archive', 0
UNION ALL SELECT 'login_log', 0
UNION ALL SELECT 'temp_access_log', 0
