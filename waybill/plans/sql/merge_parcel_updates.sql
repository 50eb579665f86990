WITH accepted AS (
    SELECT DISTINCT change_id, change_time, new_parcel.*
    FROM row_changes
    WHERE table_name = 'parcels' AND operation = 'UPDATE'
      AND new_parcel.weight_kg > 0 AND new_parcel.declared_value >= 0
      AND new_parcel.departure_department_id IN (SELECT id FROM departments)
      AND new_parcel.arrival_department_id IN (SELECT id FROM departments)
),
versions AS (SELECT * FROM parcels UNION ALL BY NAME SELECT * FROM accepted)
SELECT id, p.tracking_number, v.departure_department_id, v.arrival_department_id, v.weight_kg,
       v.declared_value, v.tags, count(change_id) OVER (PARTITION BY id) AS updates_accepted
FROM versions v JOIN parcels p USING (id)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY change_time DESC NULLS LAST, change_id DESC
) = 1
