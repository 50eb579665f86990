WITH mentions AS (
    SELECT request_id, request_time, 'sender' AS party, sender_last_name AS last_name,
           sender_first_name AS first_name, sender_phone AS phone, sender_address AS address
    FROM registration_requests
    UNION
    SELECT request_id, request_time, 'recipient', recipient_last_name,
           recipient_first_name, recipient_phone, recipient_address
    FROM registration_requests
),
people AS (
    SELECT last_name, first_name, phone, min(id) AS stored_id, arg_min(address, id) AS on_file
    FROM postal_clients
    GROUP BY ALL
),
ordered AS (
    SELECT *, row_number() OVER (ORDER BY request_time, request_id, party DESC) AS turn
    FROM mentions LEFT JOIN people USING (last_name, first_name, phone)
    WHERE last_name IS NOT NULL AND first_name IS NOT NULL AND phone IS NOT NULL
),
introduced AS (
    SELECT *, first(turn) OVER person AS first_turn, first(address) OVER person AS first_address
    FROM ordered
    WINDOW person AS (PARTITION BY last_name, first_name, phone ORDER BY turn)
)
SELECT request_id, party,
       coalesce(stored_id, (SELECT coalesce(max(id), 0) FROM postal_clients)
           + dense_rank() OVER (PARTITION BY stored_id ORDER BY first_turn)) AS client_id,
       stored_id IS NULL AS is_new,
       if(is_new, first_address, on_file) AS address
FROM introduced
