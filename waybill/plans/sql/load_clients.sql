WITH lines AS (
    SELECT DISTINCT line_id, staged_at,
           if(json_type(try_cast(payload AS JSON)) = 'OBJECT', payload, NULL) AS doc
    FROM staged_rows
    WHERE target_table = 'postal_clients'
),
typed AS (
    SELECT line_id, doc,
           doc ->> 'last_name' AS last_name,
           doc ->> 'first_name' AS first_name,
           doc ->> 'middle_name' AS middle_name,
           doc ->> 'phone' AS phone,
           doc ->> 'address' AS address
    FROM lines
),
checked AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN last_name IS NULL OR first_name IS NULL
          OR phone IS NULL OR address IS NULL
            THEN 'missing_value'
        WHEN greatest(length(last_name), length(first_name), length(middle_name)) > 100
          OR length(phone) > 20
            THEN 'too_long'
    END AS reason
    FROM typed
),
accepted AS (
    SELECT line_id,
           (SELECT coalesce(max(id), 0) FROM postal_clients)
               + row_number() OVER (ORDER BY line_id) AS id,
           last_name, first_name, middle_name, phone, address
    FROM checked
    WHERE reason IS NULL
)
SELECT line_id, reason, accepted.* EXCLUDE (line_id)
FROM checked LEFT JOIN accepted USING (line_id)
