SELECT DISTINCT change_id, new_employee.id AS employee_id,
       old_employee.password_hash IS DISTINCT FROM new_employee.password_hash AS password_changed,
       CASE WHEN password_changed AND allow_password_change IS DISTINCT FROM 'true'
           THEN 'password_protected'
       END AS reason
FROM row_changes
WHERE table_name = 'employees' AND operation = 'UPDATE'
