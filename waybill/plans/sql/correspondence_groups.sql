WITH RECURSIVE links AS (
    SELECT sender_client_id AS a, recipient_client_id AS b FROM parcels
    UNION
    SELECT recipient_client_id, sender_client_id FROM parcels
),
-- Each client takes the lowest label among its neighbours until no label improves.
labels (id, label) USING KEY (id) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT links.b, min(labels.label)
    FROM labels JOIN links ON links.a = labels.id JOIN recurring.labels known ON known.id = links.b
    WHERE labels.label < known.label
    GROUP BY links.b
),
sent AS (SELECT sender_client_id AS id, sum(declared_value) AS revenue FROM parcels GROUP BY 1)
SELECT id AS client_id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size,
       (sum(revenue) OVER (PARTITION BY label))::DECIMAL(22, 2) AS group_revenue
FROM labels LEFT JOIN sent USING (id)
