WITH asked (id, side, instant) AS (
    SELECT id, 'old', departure_time - INTERVAL 24 HOUR FROM routes
    UNION ALL
    SELECT id, 'new', departure_time FROM routes
),
states AS {{states_at}}
SELECT
    id,
    routes.departure_time,
    o.rev AS old_rev, n.rev AS new_rev,
    o.code_share AS old_code_share, n.code_share AS new_code_share,
    o.stops AS old_stops, n.stops AS new_stops,
    o.equipment AS old_equipment, n.equipment AS new_equipment
FROM routes
JOIN (FROM states WHERE side = 'old') AS o USING (id)
JOIN (FROM states WHERE side = 'new') AS n USING (id)
WHERE (o.code_share, o.stops, o.equipment) IS DISTINCT FROM (n.code_share, n.stops, n.equipment)
