WITH RECURSIVE flights AS (
    SELECT DISTINCT airline, source_airport, destination_airport, departure_time
    FROM routes
    WHERE airline <> '' AND source_airport <> '' AND destination_airport <> ''
        AND departure_time IS NOT NULL
),
a_week_later AS (SELECT * REPLACE (departure_time + INTERVAL 7 DAY AS departure_time) FROM flights),
series AS (
    SELECT *, departure_time AS first_departure FROM (FROM flights EXCEPT FROM a_week_later)
    UNION ALL
    FROM (SELECT * REPLACE (departure_time + INTERVAL 7 DAY AS departure_time) FROM series)
    SEMI JOIN flights USING (airline, source_airport, destination_airport, departure_time)
)
SELECT
    airline, source_airport, destination_airport, first_departure,
    max(departure_time) AS last_departure,
    CAST(isodow(first_departure) AS INTEGER) AS iso_weekday,
    count(*) AS week_count
FROM series
GROUP BY ALL
