WITH records AS (SELECT id, count(*) AS feed_rows FROM {{rekey_by_identity}} GROUP BY id),
changes AS (SELECT id, count(*) AS changed FROM {{route_history}} GROUP BY id)
SELECT
    id, code_share, stops, equipment, version,
    coalesce(changed, 0) AS history_rows,
    coalesce(changed, 0) AS revisions,
    feed_rows
FROM {{ingest_route_events}}
JOIN records USING (id)
LEFT JOIN changes USING (id)
