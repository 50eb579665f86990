-- A path's cost is minutes * 1000000 + legs, so the least cost also has the fewest legs.
WITH RECURSIVE best (start, finish, cost) USING KEY (start, finish) AS (
    SELECT DISTINCT departure_department_id, departure_department_id, 0::HUGEINT FROM parcels
    UNION ALL
    SELECT b.start, leg.arrival_department_id,
           min(b.cost + leg.expected_minutes::HUGEINT * 1000000 + 1) AS offer
    FROM best b
    JOIN route_segments leg ON leg.departure_department_id = b.finish AND leg.expected_minutes >= 0
    LEFT JOIN recurring.best known
        ON known.start = b.start AND known.finish = leg.arrival_department_id
    GROUP BY b.start, leg.arrival_department_id
    HAVING coalesce(offer < min(known.cost), true)
)
SELECT departure_department_id, arrival_department_id, count(*) AS parcels_count,
       (cost // 1000000)::BIGINT AS minutes, (cost % 1000000)::INTEGER AS legs
FROM parcels LEFT JOIN best ON start = departure_department_id AND finish = arrival_department_id
GROUP BY ALL
