SELECT request_id, reason, parcel_id, status_id FROM {{apply_status_changes}}
