SELECT * FROM postal_clients WHERE starts_with(phone, '8916')
