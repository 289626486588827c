WITH asked (id, side, instant) AS (
    SELECT id, 'old', TIMESTAMP '2025-02-01' FROM routes_aud
    UNION
    SELECT id, 'new', TIMESTAMP '2025-02-22' FROM routes_aud
),
states AS {{states_at}}
SELECT
    id,
    CASE
        WHEN o.rev IS NULL THEN 'added'
        WHEN n.rev IS NULL THEN 'removed'
        WHEN (o.code_share, o.stops, o.equipment)
            IS DISTINCT FROM (n.code_share, n.stops, n.equipment) THEN 'changed'
    END AS change_kind,
    o.code_share AS old_code_share, n.code_share AS new_code_share,
    o.stops AS old_stops, n.stops AS new_stops,
    o.equipment AS old_equipment, n.equipment AS new_equipment
FROM (FROM states WHERE side = 'old') AS o
FULL JOIN (FROM states WHERE side = 'new') AS n USING (id)
WHERE change_kind IS NOT NULL
