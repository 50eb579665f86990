SELECT 'postal_clients' AS table_name, id, last_name, first_name, middle_name,
       '***MASKED***' AS phone, '***MASKED***' AS address, NULL AS login
FROM postal_clients
UNION ALL
SELECT 'employees', id, last_name, first_name, middle_name, NULL, NULL, login FROM employees
