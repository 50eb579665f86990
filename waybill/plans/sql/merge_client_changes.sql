WITH decisive AS (
    SELECT if(operation = 'DELETE', old_client.id, new_client.id) AS id, operation, new_client
    FROM row_changes
    WHERE table_name = 'postal_clients' AND id IS NOT NULL AND CASE
        WHEN operation = 'DELETE'
            THEN id NOT IN (SELECT unnest([sender_client_id, recipient_client_id]) FROM parcels)
        WHEN operation IN ('INSERT', 'UPDATE')
            THEN length(new_client.last_name) <= 100 AND length(new_client.first_name) <= 100
             AND coalesce(length(new_client.middle_name), 0) <= 100
             AND length(new_client.phone) <= 20 AND new_client.address IS NOT NULL
    END
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_time DESC, change_id DESC) = 1
)
SELECT * FROM postal_clients ANTI JOIN decisive USING (id)
UNION ALL
SELECT unnest(new_client) FROM decisive WHERE operation <> 'DELETE'
