WITH RECURSIVE mentions AS (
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
matched AS (SELECT * FROM mentions LEFT JOIN people USING (last_name, first_name, phone)),
requests AS (
    SELECT DISTINCT *,
           try_cast(weight_kg AS DECIMAL(10, 3)) AS weight,
           try_cast(declared_value AS DECIMAL(12, 2)) AS worth,
           (SELECT min(l.id) FROM route_segments l
            WHERE l.id = r.segment_id
               OR (r.segment_id IS NULL AND l.departure_department_id = r.departure_department_id)
           ) AS leg
    FROM registration_requests r
),
screened AS (
    SELECT *, CASE
        WHEN weight_kg <= 0 OR declared_value < 0 THEN 'bad_amount'
        WHEN sender_phone IS NULL OR recipient_phone IS NULL THEN 'missing_phone'
        WHEN (employee_login IN (SELECT login FROM employees)) IS NOT TRUE THEN 'unknown_employee'
        WHEN weight IS NULL OR weight = 0 OR worth IS NULL
          OR (departure_department_id IN (SELECT id FROM departments)) IS NOT TRUE
          OR (arrival_department_id IN (SELECT id FROM departments)) IS NOT TRUE
          OR request_id IN (
              SELECT request_id FROM matched
              WHERE (length(last_name) <= 100 AND length(first_name) <= 100) IS NOT TRUE
                 OR length(phone) > 20
          ) THEN 'constraint'
    END AS fault
    FROM requests
),
-- A person's address is the one of their first mention in a request.
strangers AS (
    SELECT request_id, [last_name, first_name, phone] AS person, address IS NULL AS is_bare
    FROM matched
    WHERE stored_id IS NULL
    QUALIFY party = max(party) OVER (PARTITION BY request_id, person)
        AND bool_or(is_bare) OVER (PARTITION BY person)
),
queue AS MATERIALIZED (
    SELECT request_id, fault, leg, row_number() OVER (ORDER BY request_time, request_id) AS turn,
           ARRAY(SELECT person FROM strangers WHERE request_id = s.request_id) AS named,
           ARRAY(SELECT person FROM strangers WHERE request_id = s.request_id AND is_bare) AS bare
    FROM screened s
),
last_parcel AS (SELECT coalesce(max(id), 0) AS id FROM parcels),
taken AS MATERIALIZED (
    SELECT tracking_number FROM parcels
    WHERE try_cast(tracking_number[3:-3] AS BIGINT) > (FROM last_parcel)
),
-- The recursion judges the requests strictly one after another.
walk (turn, request_id, reason, parcel_id, created) AS (
    SELECT 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, id, []::VARCHAR[][] FROM last_parcel
    UNION ALL
    SELECT turn, request_id, verdict,
           parcel_id + if(coalesce(verdict, 'duplicate_key') = 'duplicate_key', 1, 0),
           if(verdict IS NULL, list_distinct(created || named), created)
    FROM (
        SELECT q.*, parcel_id, created, coalesce(fault, CASE
            WHEN NOT list_has_all(created, bare) THEN 'constraint'
            WHEN leg IS NULL THEN 'no_leg'
            WHEN printf('RR%010dRU', parcel_id + 1) IN (FROM taken) THEN 'duplicate_key'
        END) AS verdict
        FROM walk w JOIN queue q ON q.turn = w.turn + 1
    )
),
judged AS (SELECT s.*, reason, parcel_id FROM screened s JOIN walk USING (request_id)),
turns AS (
    SELECT *, row_number() OVER (ORDER BY request_time, request_id, party DESC) AS turn
    FROM matched
    WHERE request_id IN (SELECT request_id FROM judged WHERE reason IS NULL)
),
clients AS (
    SELECT request_id, party,
           coalesce(stored_id, (SELECT coalesce(max(id), 0) FROM postal_clients)
               + dense_rank() OVER (PARTITION BY stored_id ORDER BY first_turn)) AS client_id
    FROM (
        SELECT *, min(turn) OVER (PARTITION BY last_name, first_name, phone) AS first_turn
        FROM turns
    )
),
accepted AS (
    SELECT j.request_id, parcel_id,
           s.client_id AS sender_client_id, r.client_id AS recipient_client_id,
           weight AS weight_kg, worth AS declared_value, leg AS segment_id
    FROM judged j
    JOIN clients s ON s.request_id = j.request_id AND s.party = 'sender'
    JOIN clients r ON r.request_id = j.request_id AND r.party = 'recipient'
)
SELECT request_id, reason, parcel_id, printf('RR%010dRU', parcel_id) AS tracking_number,
       accepted.* EXCLUDE (request_id, parcel_id)
FROM (SELECT request_id, reason FROM judged) LEFT JOIN accepted USING (request_id)
