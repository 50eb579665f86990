SELECT id, phone, address, NULL::VARCHAR AS phone_wrong_key FROM postal_clients
