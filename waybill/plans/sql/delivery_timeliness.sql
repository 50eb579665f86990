WITH classed AS (
    SELECT arrival_department_id, date_trunc('month', created_at)::DATE AS month,
           CASE WHEN lo IS NULL OR hi IS NULL THEN 'no_period'
                WHEN delivered IS NULL THEN 'undelivered'
                WHEN delivered < lo THEN 'early'
                WHEN delivered > hi THEN 'late'
                ELSE 'on_time'
           END AS class
    FROM (
        SELECT *, unnest(expected_delivery_period),
               (SELECT min(event_timestamp)::DATE FROM parcel_movements
                WHERE parcel_id = p.id AND status_id = 8) AS delivered
        FROM parcels p
    )
)
SELECT arrival_department_id, month, count(*) AS parcels_count,
       count(*) FILTER (class = 'no_period') AS no_period,
       count(*) FILTER (class = 'undelivered') AS undelivered,
       count(*) FILTER (class = 'early') AS early,
       count(*) FILTER (class = 'late') AS late,
       count(*) FILTER (class = 'on_time') AS on_time
FROM classed
GROUP BY ALL
