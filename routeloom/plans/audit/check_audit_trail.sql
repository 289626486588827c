WITH newest AS (
    SELECT routes_aud.* REPLACE (versions.version AS version)
    FROM routes_aud
    JOIN {{route_versions}} AS versions USING (id, rev)
    QUALIFY rev = max(rev) OVER (PARTITION BY id)
),
oldest AS (FROM routes_aud QUALIFY rev = min(rev) OVER (PARTITION BY id)),
alive AS (FROM newest WHERE revtype IS DISTINCT FROM 2)
SELECT id, 'no_history' AS problem FROM routes ANTI JOIN routes_aud USING (id)
UNION
SELECT id, 'no_row' FROM alive ANTI JOIN routes USING (id)
UNION
SELECT id, 'deleted_but_stored' FROM newest SEMI JOIN routes USING (id) WHERE revtype = 2
UNION
SELECT id, 'no_insert' FROM oldest WHERE revtype IS DISTINCT FROM 0
UNION
SELECT id, 'no_revision_time' FROM routes_aud LEFT JOIN revinfo USING (rev) WHERE revtstmp IS NULL
UNION
SELECT id, 'values_differ'
FROM alive AS a
JOIN routes AS r USING (id)
WHERE (a.airline, a.source_airport, a.destination_airport, a.code_share, a.stops, a.equipment,
       a.departure_time)
    IS DISTINCT FROM
      (r.airline, r.source_airport, r.destination_airport, r.code_share, r.stops, r.equipment,
       r.departure_time)
UNION
SELECT id, 'version_differs' FROM alive JOIN routes USING (id) WHERE alive.version <> routes.version
