WITH records AS (
    SELECT
        id, msg_value, (code_share, stops, equipment) AS state,
        lag(state) OVER (PARTITION BY id ORDER BY seq) AS state_before
    FROM {{log_records}}
)
SELECT
    id,
    CAST(row_number() OVER (ORDER BY count(*) DESC, id) AS INTEGER) AS place,
    count(*) AS deliveries,
    count(DISTINCT msg_value) AS distinct_payloads,
    count(*) FILTER (state_before IS DISTINCT FROM state) - 1 AS real_changes,
    deliveries / (SELECT count(*) FROM records) AS share
FROM records
GROUP BY id
QUALIFY place <= 100
