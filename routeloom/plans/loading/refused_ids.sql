-- The routes that a database would refuse, for an over-long text or a missing revision.
SELECT id
FROM (FROM routes UNION ALL BY NAME FROM routes_aud)
WHERE length(id) > 32
    OR greatest(length(created_by), length(updated_by)) > 64
    OR greatest(
        length(airline), length(source_airport), length(destination_airport),
        length(code_share), length(equipment)
    ) > 255
UNION
SELECT id
FROM routes_aud
WHERE rev NOT IN (SELECT rev FROM revinfo WHERE coalesce(length(username), 0) <= 64)
