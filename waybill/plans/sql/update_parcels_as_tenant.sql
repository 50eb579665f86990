WITH start AS (
    SELECT *, (SELECT department_id FROM tenants WHERE id = 1) AS home FROM parcels
), first_reached AS (
    SELECT 1 AS statement_no, id, home <> 3 AS fails
    FROM start
    WHERE created_at >= TIMESTAMP '2026-02-01'
      AND home IN (departure_department_id, arrival_department_id)
), moved AS (
    SELECT * REPLACE (
        if(id IN (SELECT id FROM first_reached WHERE NOT fails), 3, departure_department_id)
            AS departure_department_id
    )
    FROM start
), second_reached AS (
    SELECT 2 AS statement_no, id, home <> departure_department_id AS fails
    FROM moved
    WHERE weight_kg < 1.5 AND home IN (departure_department_id, arrival_department_id)
), outcomes AS (
    SELECT statement_no, id,
           CASE WHEN fails THEN 'check_failed'
                WHEN bool_or(fails) OVER (PARTITION BY statement_no) THEN 'rolled_back'
                ELSE 'updated'
           END AS outcome
    FROM (FROM first_reached UNION ALL FROM second_reached)
)
SELECT statement_no, id, outcome, departure_department_id, arrival_department_id,
       if(id IN (SELECT id FROM outcomes WHERE statement_no = 2 AND outcome = 'updated'),
          1.5, weight_kg)::DECIMAL(10, 3) AS weight_kg
FROM outcomes JOIN moved USING (id)
