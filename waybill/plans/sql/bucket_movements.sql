SELECT * FROM parcel_movements
