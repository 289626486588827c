WITH payloads AS (SELECT DISTINCT msg_value FROM route_feed)
SELECT
    feed_seq,
    msg_key,
    published_at,
    CASE
        WHEN feed.msg_value IS NULL THEN 'tombstone'
        WHEN parsed.msg_value IS NULL THEN 'corrupt'
        ELSE 'route'
    END AS status,
    parsed.* EXCLUDE (msg_value, fault)
FROM (SELECT DISTINCT * FROM route_feed) AS feed
LEFT JOIN {{parsed_payloads}} AS parsed ON parsed.msg_value = feed.msg_value AND fault IS NULL
