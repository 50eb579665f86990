WITH grants AS (
    SELECT *, event_time + to_minutes(duration_min) AS expires_at
    FROM session_events
    WHERE event_type = 'request_privilege' AND duration_min IS NOT NULL
)
SELECT d.event_id, g.event_id AS grant_event_id, g.expires_at,
       CASE WHEN g.event_id IS NULL THEN 'no_grant'
            WHEN g.operation IS DISTINCT FROM 'DELETE_PARCEL' THEN 'other_operation'
            WHEN g.expires_at < d.event_time THEN 'expired'
       END AS reason
FROM session_events d
LEFT JOIN grants g ON g.session_id = d.session_id AND g.event_time <= d.event_time
WHERE d.event_type = 'delete_parcel'
QUALIFY row_number() OVER (PARTITION BY d.event_id ORDER BY g.event_time DESC, g.event_id DESC) = 1
