WITH RECURSIVE flights AS (
    SELECT
        id, updated_at, departure_time,
        list_transform(
            [airline, source_airport, destination_airport],
            lambda text: upper(replace(trim(coalesce(text, ''), ' '), 'ß', 'SS'))
        ) AS leg
    FROM routes
    WHERE NOT list_contains(leg, '')
),
links AS (
    SELECT a.id, b.id AS other
    FROM flights AS a
    JOIN flights AS b USING (leg)
    WHERE abs(epoch_us(a.departure_time) - epoch_us(b.departure_time)) <= 15 * 60 * 1000000
),
chained AS (
    FROM links
    UNION
    SELECT chained.id, links.other FROM chained JOIN links ON links.id = chained.other
),
clusters AS (SELECT id, min(other) AS cluster_id, count(*) AS cluster_size FROM chained GROUP BY id)
SELECT
    clusters.*,
    row_number() OVER (PARTITION BY cluster_id ORDER BY updated_at DESC, id) = 1 AS preferred
FROM clusters
JOIN flights USING (id)
WHERE cluster_size > 1
