-- The recursion applies each sender's discount changes strictly one after another.
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT new_client.id AS sender, new_client.personal_discount AS discount,
           row_number() OVER (PARTITION BY sender ORDER BY change_time, change_id) AS turn
    FROM (SELECT DISTINCT * FROM row_changes WHERE table_name = 'postal_clients')
    WHERE operation = 'UPDATE' AND old_client IS NOT NULL AND new_client IS NOT NULL
      AND old_client.personal_discount IS DISTINCT FROM new_client.personal_discount
),
walk (id, sender_client_id, old_value, new_value, turn, steps_applied) AS (
    SELECT id, sender_client_id, declared_value, declared_value, 0::BIGINT, 0::BIGINT
    FROM {{open_parcels}}
    UNION ALL
    SELECT id, sender_client_id, old_value, if(offer >= 0, offer, new_value), turn + 1,
           steps_applied + if(offer >= 0, 1, 0)
    FROM (
        SELECT w.*, try_cast(
            w.new_value::DECIMAL(24, 2) * (100 - s.discount) * 0.01 AS DECIMAL(12, 2)
        ) AS offer
        FROM walk w JOIN steps s ON s.sender = w.sender_client_id AND s.turn = w.turn + 1
    )
)
SELECT * EXCLUDE (turn), turn - steps_applied AS steps_refused
FROM walk
WHERE turn > 0
QUALIFY turn = max(turn) OVER (PARTITION BY id)
