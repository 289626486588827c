WITH RECURSIVE arrivals (airport, ready_at, last_route_id) AS (
    SELECT 'XBPJF', TIMESTAMP '2025-02-01', CAST(NULL AS VARCHAR)
    UNION
    SELECT target, departure_time + INTERVAL 3 HOUR, id
    FROM arrivals
    JOIN {{flights_between_airports}} ON source = airport AND departure_time >= ready_at
)
FROM arrivals
QUALIFY row_number() OVER (PARTITION BY airport ORDER BY ready_at, last_route_id) = 1
