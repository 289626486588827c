WITH updates AS (
    FROM (SELECT *, lag(routes_aud) OVER (PARTITION BY id ORDER BY rev) AS earlier FROM routes_aud)
    WHERE earlier.rev IS NOT NULL
        AND earlier.revtype IS DISTINCT FROM 2
        AND coalesce(revtype, 1) NOT IN (0, 2)
),
fields (id, rev, field_name, old_value, new_value) AS (
    SELECT id, rev, 'code_share', earlier.code_share, code_share FROM updates
    UNION ALL
    SELECT id, rev, 'stops', CAST(earlier.stops AS VARCHAR), CAST(stops AS VARCHAR) FROM updates
    UNION ALL
    SELECT id, rev, 'equipment', earlier.equipment, equipment FROM updates
)
SELECT fields.*, username, epoch_ms(revtstmp) AS changed_at
FROM fields
LEFT JOIN revinfo USING (rev)
WHERE old_value IS DISTINCT FROM new_value
