SELECT * EXCLUDE (password_hash)
FROM employees
WHERE login IN (SELECT user_name FROM session_events)
