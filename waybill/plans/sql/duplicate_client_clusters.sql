WITH RECURSIVE links AS (
    SELECT x.id AS a, y.id AS b
    FROM postal_clients x JOIN postal_clients y USING (last_name, first_name)
    WHERE x.id = y.id
       OR (x.phone = y.phone AND x.phone <> '')
       OR (x.address = y.address AND x.address <> '')
),
-- Each client takes the lowest label among its neighbours until no label improves.
labels (id, label) USING KEY (id) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT links.b, min(labels.label)
    FROM labels JOIN links ON links.a = labels.id JOIN recurring.labels known ON known.id = links.b
    WHERE labels.label < known.label
    GROUP BY links.b
)
SELECT id, label AS cluster_id, count(*) OVER (PARTITION BY label) AS cluster_size
FROM labels
