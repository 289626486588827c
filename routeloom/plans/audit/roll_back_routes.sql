WITH authored AS (FROM routes_aud LEFT JOIN revinfo USING (rev)),
spoiled AS (
    FROM authored QUALIFY rev = max(rev) OVER (PARTITION BY id) AND username = 'loader_01'
),
targets AS (
    SELECT * REPLACE (coalesce(stops, 0) AS stops)
    FROM authored
    WHERE username IS DISTINCT FROM 'loader_01'
    QUALIFY rev = max(rev) OVER (PARTITION BY id) AND revtype IS DISTINCT FROM 2
)
SELECT id, t.rev AS restored_rev, t.code_share, t.stops, t.equipment, r.version + 1 AS version
FROM routes AS r
JOIN targets AS t USING (id)
SEMI JOIN spoiled USING (id)
WHERE (t.code_share, t.stops, t.equipment) IS DISTINCT FROM (r.code_share, r.stops, r.equipment)
