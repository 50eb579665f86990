SELECT DISTINCT event_id AS log_id, event_time AS login_time, user_name AS session_user_name,
       current_user_name, client_ip
FROM session_events
WHERE event_type = 'login'
