SELECT
    CAST(3 - bit_count(grouping(airline, source_airport, destination_airport)) AS INTEGER) AS depth,
    airline,
    source_airport,
    destination_airport,
    count(*) AS route_count,
    count(*) FILTER (stops = 0) AS nonstop,
    count(*) FILTER (code_share = 'Y') AS code_shares,
    count(DISTINCT equipment) AS equipment_kinds,
    min(departure_time) AS first_departure,
    max(departure_time) AS last_departure
FROM routes
GROUP BY ROLLUP (airline, source_airport, destination_airport)
