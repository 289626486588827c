SELECT
    line.line_id,
    line.id,
    routes.id IS NOT NULL AS found,
    routes.code_share AS stored_code_share,
    routes.stops AS stored_stops,
    routes.equipment AS stored_equipment,
    routes.version AS stored_version,
    CASE WHEN found THEN
        (line.code_share, line.stops, line.equipment)
        IS DISTINCT FROM (routes.code_share, routes.stops, routes.equipment)
    END AS differs
FROM {{to_route_rows}} AS line
LEFT JOIN routes ON routes.id = line.id
