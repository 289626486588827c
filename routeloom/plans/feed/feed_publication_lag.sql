WITH changes AS (
    SELECT
        *,
        lead(updated_at) OVER (
            PARTITION BY id, code_share, stops, equipment ORDER BY updated_at, rev
        ) AS repeated_at
    FROM routes_aud
    WHERE revtype IS DISTINCT FROM 2 AND updated_at IS NOT NULL
)
SELECT
    id,
    rev,
    updated_at AS changed_at,
    min(published_at) AS published_at,
    (epoch_us(min(published_at)) - epoch_us(updated_at)) // 1000 AS lag_ms
FROM changes AS kept
LEFT JOIN {{decode_route_changes}} AS sent
    ON msg_key = id
    AND status = 'route'
    AND published_at >= updated_at
    AND published_at < coalesce(repeated_at, 'infinity')
    AND (sent.code_share, sent.stops, sent.equipment)
        IS NOT DISTINCT FROM (kept.code_share, kept.stops, kept.equipment)
GROUP BY id, rev, updated_at
