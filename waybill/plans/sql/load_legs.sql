WITH lines AS (
    SELECT DISTINCT line_id, staged_at,
           if(json_type(try_cast(payload AS JSON)) = 'OBJECT', payload, NULL) AS doc
    FROM staged_rows
    WHERE target_table = 'route_segments'
),
typed AS (
    SELECT line_id, doc,
           doc ->> 'departure_zip' AS departure_zip,
           doc ->> 'arrival_zip' AS arrival_zip,
           try_cast(doc ->> 'expected_minutes' AS INTEGER) AS expected_minutes,
           0::DECIMAL(5, 2) AS discount_rate
    FROM lines
),
checked AS (
    SELECT *, CASE
        WHEN doc IS NULL
          OR ((doc ->> 'expected_minutes') IS NOT NULL AND expected_minutes IS NULL)
            THEN 'malformed'
        WHEN departures > 1 OR arrivals > 1 THEN 'ambiguous_zip'
        WHEN departures IS NULL OR arrivals IS NULL THEN 'unknown_zip'
        WHEN departure_department_id = arrival_department_id THEN 'self_loop'
    END AS reason
    FROM typed
    LEFT JOIN (
        SELECT zip_code AS departure_zip, min(id) AS departure_department_id, count(*) AS departures
        FROM departments
        GROUP BY zip_code
    ) USING (departure_zip)
    LEFT JOIN (
        SELECT zip_code AS arrival_zip, min(id) AS arrival_department_id, count(*) AS arrivals
        FROM departments
        GROUP BY zip_code
    ) USING (arrival_zip)
),
accepted AS (
    SELECT line_id,
           (SELECT coalesce(max(id), 0) FROM route_segments)
               + row_number() OVER (ORDER BY line_id) AS id,
           departure_department_id, arrival_department_id, expected_minutes, discount_rate
    FROM checked
    WHERE reason IS NULL
)
SELECT line_id, reason, accepted.* EXCLUDE (line_id)
FROM checked LEFT JOIN accepted USING (line_id)
