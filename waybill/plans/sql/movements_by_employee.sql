SELECT * FROM parcel_movements WHERE employee_id = 17
