SELECT
    coalesce(airline, '') AS airline,
    coalesce(stored_source, '') AS source_airport,
    coalesce(stored_destination, '') AS destination_airport,
    count(DISTINCT id) AS copies,
    count(*) AS deliveries,
    min(departure_time) AS first_departure,
    max(departure_time) AS last_departure
FROM {{log_records}}
WHERE defaulted
GROUP BY 1, 2, 3
HAVING copies > 1
