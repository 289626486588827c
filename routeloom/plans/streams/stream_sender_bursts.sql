WITH pauses AS (
    SELECT
        airline, sent_at, arrived_at,
        sent_at - lag(sent_at) OVER (PARTITION BY airline ORDER BY sent_at) AS pause
    FROM {{log_records}}
    WHERE airline IS NOT NULL AND sent_at IS NOT NULL
),
bursts AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTE) OVER by_time AS burst
    FROM pauses
    WINDOW by_time AS (PARTITION BY airline ORDER BY sent_at)
)
SELECT
    airline,
    min(sent_at) AS first_sent,
    max(sent_at) AS last_sent,
    count(*) AS deliveries,
    count(*) FILTER (arrived_at > sent_at + INTERVAL 1 HOUR) AS late_deliveries
FROM bursts
GROUP BY airline, burst
