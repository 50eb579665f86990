SELECT * FROM {{register_parcels}}
