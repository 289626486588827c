SELECT
    CAST(arrived_at AS DATE) AS arrival_date,
    records.airline,
    count(*) FILTER (revtype = 0) AS inserted,
    count(*) FILTER (revtype = 1) AS updated,
    count(*) FILTER (revtype IS NULL) AS unchanged
FROM {{log_records}} AS records
LEFT JOIN {{route_history}} USING (seq)
GROUP BY ALL
