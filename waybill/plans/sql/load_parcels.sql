WITH lines AS (
    SELECT DISTINCT line_id, staged_at,
           if(json_type(try_cast(payload AS JSON)) = 'OBJECT', payload, NULL) AS doc
    FROM staged_rows
    WHERE target_table = 'parcels'
),
typed AS (
    SELECT line_id, doc,
           doc ->> 'tracking_number' AS tracking_number,
           try_cast(doc ->> 'sender_client_id' AS BIGINT) AS sender_client_id,
           try_cast(doc ->> 'recipient_client_id' AS BIGINT) AS recipient_client_id,
           try_cast(doc ->> 'departure_department_id' AS BIGINT) AS departure_department_id,
           try_cast(doc ->> 'arrival_department_id' AS BIGINT) AS arrival_department_id,
           try_cast(doc ->> 'weight_kg' AS DECIMAL(10, 3)) AS weight_kg,
           if(json_exists(doc, '$.declared_value'),
              try_cast(doc ->> 'declared_value' AS DECIMAL(12, 2)), 0) AS declared_value,
           if(json_exists(doc, '$.created_at'),
              try_cast(doc ->> 'created_at' AS TIMESTAMP), staged_at) AS created_at
    FROM lines
),
checked AS (
    SELECT *, CASE
        WHEN doc IS NULL
          OR ((doc ->> 'sender_client_id') IS NOT NULL AND sender_client_id IS NULL)
          OR ((doc ->> 'recipient_client_id') IS NOT NULL AND recipient_client_id IS NULL)
          OR ((doc ->> 'departure_department_id') IS NOT NULL AND departure_department_id IS NULL)
          OR ((doc ->> 'arrival_department_id') IS NOT NULL AND arrival_department_id IS NULL)
          OR ((doc ->> 'weight_kg') IS NOT NULL AND weight_kg IS NULL)
          OR ((doc ->> 'declared_value') IS NOT NULL AND declared_value IS NULL)
          OR ((doc ->> 'created_at') IS NOT NULL AND created_at IS NULL)
            THEN 'malformed'
        WHEN tracking_number IS NULL OR sender_client_id IS NULL
          OR recipient_client_id IS NULL OR departure_department_id IS NULL
          OR arrival_department_id IS NULL OR weight_kg IS NULL
          OR declared_value IS NULL OR created_at IS NULL
            THEN 'missing_value'
        WHEN length(tracking_number) > 20 THEN 'too_long'
        WHEN weight_kg <= 0 OR declared_value < 0 THEN 'bad_amount'
        WHEN sender_client_id NOT IN (SELECT id FROM postal_clients)
          OR recipient_client_id NOT IN (SELECT id FROM postal_clients)
          OR departure_department_id NOT IN (SELECT id FROM departments)
          OR arrival_department_id NOT IN (SELECT id FROM departments)
            THEN 'unknown_reference'
        WHEN tracking_number IN (SELECT tracking_number FROM parcels) THEN 'duplicate_key'
    END AS fault
    FROM typed
),
judged AS (
    SELECT *, coalesce(fault, if(
        row_number() OVER (PARTITION BY fault, tracking_number ORDER BY line_id) > 1,
        'duplicate_key', NULL
    )) AS reason
    FROM checked
),
accepted AS (
    SELECT line_id,
           (SELECT coalesce(max(id), 0) FROM parcels)
               + row_number() OVER (ORDER BY line_id) AS id,
           tracking_number, sender_client_id, recipient_client_id, departure_department_id,
           arrival_department_id, weight_kg, declared_value, created_at
    FROM judged
    WHERE reason IS NULL
)
SELECT line_id, reason, accepted.* EXCLUDE (line_id)
FROM judged LEFT JOIN accepted USING (line_id)
