FROM (
    SELECT
        coalesce(id, msg_key) AS id,
        CASE
            WHEN msg_key IS NULL THEN 'not_published'
            WHEN kept.id IS NULL THEN if(sent.status = 'route', 'not_stored', NULL)
            WHEN sent.status = 'tombstone' THEN 'tombstoned'
            WHEN (sent.code_share, sent.stops, sent.equipment)
                IS DISTINCT FROM (kept.code_share, kept.stops, kept.equipment) THEN 'different'
        END AS status,
        feed_seq,
        repair_value
    FROM (SELECT *, {{route_json}} AS repair_value FROM routes) AS kept
    FULL JOIN {{feed_state}} AS sent ON msg_key = id
)
WHERE status IS NOT NULL
