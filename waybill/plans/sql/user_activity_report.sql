WITH actions (id, user_name, day, kind, client_ip) AS (
    SELECT event_id, user_name, event_time::DATE, 'event ' || event_type, client_ip
    FROM session_events
    UNION SELECT change_id, user_name, change_time::DATE, 'write', NULL FROM row_changes
    UNION SELECT request_id, user_name, request_time::DATE, 'status', NULL FROM status_requests
    UNION SELECT request_id, user_name, request_time::DATE, 'registration', NULL
          FROM registration_requests
)
SELECT user_name, day,
       count(*) FILTER (kind = 'event login') AS logins,
       count(DISTINCT client_ip) FILTER (kind = 'event login') AS distinct_ips,
       count(*) FILTER (kind = 'event set_context') AS context_claims,
       count(*) FILTER (kind = 'event request_privilege') AS privilege_requests,
       count(*) FILTER (kind = 'event delete_parcel') AS delete_attempts,
       count(*) FILTER (kind = 'write') AS row_writes,
       count(*) FILTER (kind IN ('status', 'registration')) AS business_calls
FROM actions
GROUP BY ALL
