WITH lines AS (
    SELECT DISTINCT line_id, staged_at,
           if(json_type(try_cast(payload AS JSON)) = 'OBJECT', payload, NULL) AS doc
    FROM staged_rows
    WHERE target_table = 'parcel_movements'
),
typed AS (
    SELECT line_id, doc,
           try_cast(doc ->> 'parcel_id' AS BIGINT) AS parcel_id,
           try_cast(doc ->> 'segment_id' AS BIGINT) AS segment_id,
           try_cast(doc ->> 'employee_id' AS BIGINT) AS employee_id,
           try_cast(doc ->> 'status_id' AS INTEGER) AS status_id,
           if(json_exists(doc, '$.event_timestamp'),
              try_cast(doc ->> 'event_timestamp' AS TIMESTAMP), staged_at) AS event_timestamp
    FROM lines
),
checked AS (
    SELECT *, CASE
        WHEN doc IS NULL
          OR ((doc ->> 'parcel_id') IS NOT NULL AND parcel_id IS NULL)
          OR ((doc ->> 'segment_id') IS NOT NULL AND segment_id IS NULL)
          OR ((doc ->> 'employee_id') IS NOT NULL AND employee_id IS NULL)
          OR ((doc ->> 'status_id') IS NOT NULL AND status_id IS NULL)
          OR ((doc ->> 'event_timestamp') IS NOT NULL AND event_timestamp IS NULL)
            THEN 'malformed'
        WHEN parcel_id IS NULL OR segment_id IS NULL
          OR employee_id IS NULL OR status_id IS NULL
          OR event_timestamp IS NULL
            THEN 'missing_value'
        WHEN parcel_id NOT IN (SELECT id FROM parcels)
          OR segment_id NOT IN (SELECT id FROM route_segments)
          OR employee_id NOT IN (SELECT id FROM employees)
          OR status_id NOT BETWEEN 1 AND 10
            THEN 'unknown_reference'
    END AS reason
    FROM typed
    LEFT JOIN (SELECT id AS employee_id, segment_id AS rls_segment_id FROM employees)
        USING (employee_id)
),
accepted AS (
    SELECT line_id,
           (SELECT coalesce(max(id), 0) FROM parcel_movements)
               + row_number() OVER (ORDER BY line_id) AS id,
           parcel_id, segment_id, employee_id, rls_segment_id, status_id, event_timestamp
    FROM checked
    WHERE reason IS NULL
)
SELECT line_id, reason, accepted.* EXCLUDE (line_id)
FROM checked LEFT JOIN accepted USING (line_id)
