-- The last route or tombstone of each key.
FROM {{decode_route_changes}}
WHERE msg_key IS NOT NULL AND status <> 'corrupt'
QUALIFY feed_seq = max(feed_seq) OVER (PARTITION BY msg_key)
