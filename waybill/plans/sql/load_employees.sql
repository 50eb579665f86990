WITH lines AS (
    SELECT DISTINCT line_id, staged_at,
           if(json_type(try_cast(payload AS JSON)) = 'OBJECT', payload, NULL) AS doc
    FROM staged_rows
    WHERE target_table = 'employees'
),
typed AS (
    SELECT line_id, doc,
           doc ->> 'last_name' AS last_name,
           doc ->> 'first_name' AS first_name,
           doc ->> 'middle_name' AS middle_name,
           try_cast(doc ->> 'department_id' AS BIGINT) AS department_id,
           try_cast(doc ->> 'segment_id' AS BIGINT) AS segment_id,
           try_cast(doc ->> 'position_id' AS INTEGER) AS position_id,
           try_cast(doc ->> 'status_id' AS INTEGER) AS status_id,
           doc ->> 'login' AS login,
           doc ->> 'password_hash' AS password_hash
    FROM lines
),
checked AS (
    SELECT *, CASE
        WHEN doc IS NULL
          OR ((doc ->> 'department_id') IS NOT NULL AND department_id IS NULL)
          OR ((doc ->> 'segment_id') IS NOT NULL AND segment_id IS NULL)
          OR ((doc ->> 'position_id') IS NOT NULL AND position_id IS NULL)
          OR ((doc ->> 'status_id') IS NOT NULL AND status_id IS NULL)
            THEN 'malformed'
        WHEN last_name IS NULL OR first_name IS NULL
          OR department_id IS NULL OR segment_id IS NULL
          OR position_id IS NULL OR status_id IS NULL
          OR login IS NULL OR password_hash IS NULL
            THEN 'missing_value'
        WHEN greatest(length(last_name), length(first_name), length(middle_name)) > 100
          OR length(password_hash) > 100 OR length(login) > 50
            THEN 'too_long'
        WHEN department_id NOT IN (SELECT id FROM departments)
          OR segment_id NOT IN (SELECT id FROM tenants)
          OR position_id NOT BETWEEN 1 AND 6 OR status_id NOT BETWEEN 1 AND 4
            THEN 'unknown_reference'
        WHEN login IN (SELECT login FROM employees) THEN 'duplicate_key'
    END AS fault
    FROM typed
),
judged AS (
    SELECT *, coalesce(fault, if(
        row_number() OVER (PARTITION BY fault, login ORDER BY line_id) > 1,
        'duplicate_key', NULL
    )) AS reason
    FROM checked
),
accepted AS (
    SELECT line_id,
           (SELECT coalesce(max(id), 0) FROM employees)
               + row_number() OVER (ORDER BY line_id) AS id,
           last_name, first_name, login, department_id, segment_id, position_id, status_id
    FROM judged
    WHERE reason IS NULL
)
SELECT line_id, reason, accepted.* EXCLUDE (line_id)
FROM judged LEFT JOIN accepted USING (line_id)
