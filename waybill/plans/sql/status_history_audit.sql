SELECT id AS movement_id, parcel_id, status_id, lag(status_id) OVER history AS previous_status_id,
       CASE WHEN bool_or(status_id BETWEEN 8 AND 10)
                 OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                THEN 'after_terminal'
            WHEN previous_status_id = status_id THEN 'same_status'
       END AS violation
FROM parcel_movements
WINDOW history AS (PARTITION BY parcel_id ORDER BY event_timestamp, id)
QUALIFY violation IS NOT NULL
