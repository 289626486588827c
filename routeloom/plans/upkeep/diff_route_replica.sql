WITH copies AS (SELECT DISTINCT * FROM routes_replica WHERE id IS NOT NULL),
summary AS (SELECT id, count(*) AS variants, max(version) AS version FROM copies GROUP BY id)
SELECT
    id,
    CASE
        WHEN variants IS NULL THEN 'only_routes'
        WHEN routes.version IS NULL THEN 'only_replica'
        WHEN variants > 1 THEN 'ambiguous'
        WHEN summary.version < routes.version THEN 'behind'
        WHEN summary.version > routes.version THEN 'ahead'
        WHEN id IN (SELECT id FROM (FROM copies EXCEPT FROM routes)) THEN 'different'
    END AS status,
    routes.version AS routes_version,
    summary.version AS replica_version
FROM routes
FULL JOIN summary USING (id)
WHERE status IS NOT NULL
