WITH flights AS (
    FROM routes
    WHERE source_airport <> '' AND destination_airport <> '' AND departure_time IS NOT NULL
)
SELECT
    inbound.id,
    count(onward.id) AS connections,
    count(*) FILTER (onward.airline = inbound.airline) AS same_airline
FROM flights AS inbound
LEFT JOIN flights AS onward
    ON onward.source_airport = inbound.destination_airport
    AND onward.destination_airport <> inbound.source_airport
    AND onward.departure_time >= inbound.departure_time + INTERVAL 2 HOUR
    AND onward.departure_time <= inbound.departure_time + INTERVAL 8 HOUR
GROUP BY inbound.id
