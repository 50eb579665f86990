SELECT * EXCLUDE (personal_discount)
FROM postal_clients
WHERE id IN (SELECT unnest([sender_client_id, recipient_client_id]) FROM {{visible_parcels}})
