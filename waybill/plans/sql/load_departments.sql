WITH lines AS (
    SELECT DISTINCT line_id, staged_at,
           if(json_type(try_cast(payload AS JSON)) = 'OBJECT', payload, NULL) AS doc
    FROM staged_rows
    WHERE target_table = 'departments'
),
typed AS (
    SELECT line_id, doc,
           doc ->> 'type_name' AS type_name,
           doc ->> 'zip_code' AS zip_code,
           doc ->> 'city' AS city,
           doc ->> 'address' AS address,
           list_position(['post_office', 'sorting_centre', 'pickup_point', 'warehouse'], type_name)
               AS department_type_id
    FROM lines
),
checked AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN type_name IS NULL OR zip_code IS NULL
          OR city IS NULL OR address IS NULL
            THEN 'missing_value'
        WHEN length(zip_code) > 10 OR length(city) > 200 THEN 'too_long'
        WHEN department_type_id IS NULL THEN 'unknown_type'
        WHEN [zip_code, address] IN (SELECT [zip_code, address] FROM departments)
            THEN 'duplicate_key'
    END AS fault
    FROM typed
),
judged AS (
    SELECT *, coalesce(fault, if(
        row_number() OVER (PARTITION BY fault, zip_code, address ORDER BY line_id) > 1,
        'duplicate_key', NULL
    )) AS reason
    FROM checked
),
accepted AS (
    SELECT line_id,
           (SELECT coalesce(max(id), 0) FROM departments)
               + row_number() OVER (ORDER BY line_id) AS id,
           department_type_id, zip_code, city, address
    FROM judged
    WHERE reason IS NULL
)
SELECT line_id, reason, accepted.* EXCLUDE (line_id)
FROM judged LEFT JOIN accepted USING (line_id)
