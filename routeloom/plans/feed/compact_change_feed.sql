SELECT msg_key, feed_seq, msg_value, published_at, count(*) OVER same_key - 1 AS superseded
FROM (SELECT DISTINCT * FROM route_feed WHERE msg_key IS NOT NULL)
WINDOW same_key AS (PARTITION BY msg_key)
QUALIFY feed_seq = max(feed_seq) OVER same_key AND msg_value IS NOT NULL
