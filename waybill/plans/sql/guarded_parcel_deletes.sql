WITH RECURSIVE attempts AS MATERIALIZED (
    SELECT DISTINCT s.*,
           if(t.department_id IN (p.departure_department_id, p.arrival_department_id),
              granted.reason, 'not_visible') AS fault
    FROM session_events s
    JOIN {{stream_temporary_grants}} granted USING (event_id)
    LEFT JOIN parcels p ON p.id = s.parcel_id
    LEFT JOIN tenants t ON t.id = s.segment_id
),
statements AS MATERIALIZED (
    SELECT user_name, event_time, list(event_id) AS events, list(event_time) AS times,
           row_number() OVER (PARTITION BY user_name ORDER BY event_time, min(event_id)) AS turn
    FROM attempts
    WHERE fault IS NULL
    GROUP BY user_name, event_time, statement_id, if(statement_id IS NULL, event_id, NULL)
),
-- The recursion judges each user's statements one after another, carrying the accepted times.
walk (user_name, turn, events, fits, accepted) AS (
    SELECT DISTINCT user_name, 0::BIGINT, []::BIGINT[], true, []::TIMESTAMP[] FROM statements
    UNION ALL
    SELECT user_name, turn, events, len(recent || times) <= 5 AS has_room,
           if(has_room, recent || times, recent)
    FROM (
        SELECT s.*, [t FOR t IN w.accepted IF t > s.event_time - INTERVAL 60 SECONDS] AS recent
        FROM walk w JOIN statements s ON s.user_name = w.user_name AND s.turn = w.turn + 1
    )
),
limited AS (SELECT unnest(events) AS event_id, 'rate_limit' AS refusal FROM walk WHERE NOT fits)
SELECT event_id, parcel_id, coalesce(fault, refusal) AS reason
FROM attempts LEFT JOIN limited USING (event_id)
