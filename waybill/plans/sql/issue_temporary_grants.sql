SELECT DISTINCT event_id AS request_id, event_time AS request_time, user_name AS caller_role,
       operation,
       CASE WHEN list_contains(db_roles, 'app_writer') IS NOT TRUE THEN 'not_writer'
            WHEN operation IS DISTINCT FROM 'DELETE_PARCEL' THEN 'bad_operation'
            WHEN duration_min IS NULL THEN 'missing_duration'
       END AS reason,
       if(reason IS NULL, event_time + to_minutes(duration_min), NULL) AS expires_at
FROM session_events LEFT JOIN employees ON login = user_name
WHERE event_type = 'request_privilege'
