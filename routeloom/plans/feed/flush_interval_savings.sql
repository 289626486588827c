SELECT
    interval_ms,
    count(*) AS records,
    count(DISTINCT (id, floor(epoch_us(arrived_at) / (interval_ms * 1000)))) AS published,
    1 - published / records AS saved_share
FROM (
    SELECT *, unnest(CAST([1000, 10000, 60000, 600000, 3600000] AS BIGINT[])) AS interval_ms
    FROM {{log_records}}
)
GROUP BY interval_ms
