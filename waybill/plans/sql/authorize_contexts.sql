SELECT DISTINCT event_id, user_name, actor_id, s.segment_id,
       e.id IS NOT NULL AND user_name IN (e.login, 'app_owner', 'postgres', 'admin') AS authorized
FROM session_events s LEFT JOIN employees e ON e.id = s.actor_id AND e.segment_id = s.segment_id
WHERE event_type = 'set_context'
