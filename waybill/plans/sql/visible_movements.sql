SELECT * FROM parcel_movements WHERE rls_segment_id = 1
