SELECT
    airline,
    equipment,
    count(*) AS route_count,
    count(*) FILTER (stops = 0) AS nonstop,
    count(*) FILTER (code_share = 'Y') AS code_shares
FROM {{latest_routes}}
GROUP BY ALL
