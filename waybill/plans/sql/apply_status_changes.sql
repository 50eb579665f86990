-- The recursion applies each parcel's requests strictly one after another.
WITH RECURSIVE looked_up AS (
    SELECT r.request_id, r.request_time, p.id AS parcel_id, e.id AS employee_id,
           e.segment_id AS rls_segment_id, newest.status_id AS stored_status,
           list_position(
               ['registered', 'accepted', 'in_transit', 'sorted', 'arrived', 'with_courier',
                'awaiting_pickup', 'delivered', 'returned', 'lost'],
               r.new_status_name
           ) AS wanted,
           CASE WHEN p.id IS NULL THEN 'unknown_parcel'
                WHEN e.id IS NULL THEN 'unknown_employee'
                WHEN wanted IS NULL THEN 'unknown_status'
                WHEN leg.id IS NULL THEN 'unknown_leg'
                WHEN r.request_time < newest.event_timestamp THEN 'late'
           END AS fault
    FROM (SELECT DISTINCT * FROM status_requests) r
    LEFT JOIN parcels p ON p.tracking_number = r.tracking_number
    LEFT JOIN employees e ON e.login = r.employee_login
    LEFT JOIN route_segments leg ON leg.id = r.segment_id
    LEFT JOIN {{latest_status}} newest ON newest.parcel_id = p.id
),
queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY parcel_id ORDER BY request_time, request_id) AS turn
    FROM looked_up
    WHERE fault IS NULL
),
walk (parcel_id, turn, request_id, status_before, verdict, status_after) AS (
    SELECT DISTINCT parcel_id, 0::BIGINT, NULL::BIGINT, NULL::INTEGER, NULL::VARCHAR, stored_status
    FROM queue
    UNION ALL
    SELECT q.parcel_id, q.turn, q.request_id, w.status_after,
           CASE WHEN w.status_after BETWEEN 8 AND 10 THEN 'terminal'
                WHEN w.status_after = q.wanted THEN 'same_status'
           END AS refusal,
           if(refusal IS NULL, q.wanted, w.status_after)
    FROM walk w JOIN queue q ON q.parcel_id = w.parcel_id AND q.turn = w.turn + 1
)
SELECT request_id, coalesce(fault, verdict) AS reason,
       if(reason IS NULL, l.parcel_id, NULL) AS parcel_id,
       if(reason IS NULL, status_before, NULL) AS previous_status_id,
       if(reason IS NULL, wanted, NULL) AS status_id,
       if(reason IS NULL, l.employee_id, NULL) AS employee_id,
       if(reason IS NULL, l.rls_segment_id, NULL) AS rls_segment_id
FROM looked_up l LEFT JOIN walk USING (request_id)
