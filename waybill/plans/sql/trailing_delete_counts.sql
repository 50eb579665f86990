SELECT event_id, user_name, event_time,
       count(*) OVER (
           PARTITION BY user_name ORDER BY epoch_us(event_time)
           RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
       ) AS deletes_in_window
FROM (SELECT DISTINCT * FROM session_events WHERE event_type = 'delete_parcel')
