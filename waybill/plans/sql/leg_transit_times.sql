WITH entries AS (
    SELECT * FROM parcel_movements
    WINDOW history AS (PARTITION BY parcel_id ORDER BY event_timestamp, id)
    QUALIFY lag(segment_id) OVER history IS DISTINCT FROM segment_id
        AND bool_or(status_id BETWEEN 8 AND 10)
            OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NOT TRUE
), durations AS (
    SELECT segment_id,
           epoch_us(lead(event_timestamp) OVER (PARTITION BY parcel_id ORDER BY event_timestamp, id))
               - epoch_us(event_timestamp) AS micros
    FROM entries
    QUALIFY micros IS NOT NULL
), ranked AS (
    SELECT *, 10 * count(*) OVER (PARTITION BY segment_id ORDER BY micros)
                  >= 9 * count(*) OVER (PARTITION BY segment_id) AS covers_most
    FROM durations
)
SELECT leg.id AS segment_id, expected_minutes, count(micros) AS passages,
       CASE WHEN expected_minutes IS NOT NULL
            THEN count(*) FILTER (micros > expected_minutes::BIGINT * 60000000)
       END AS late_passages,
       sum(micros)::DOUBLE / count(micros) / 60000000 AS mean_minutes,
       min(micros) FILTER (covers_most) / 60000000 AS p90_minutes
FROM route_segments leg LEFT JOIN ranked ON ranked.segment_id = leg.id
GROUP BY leg.id, expected_minutes
