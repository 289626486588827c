WITH counted AS (
    SELECT
        source_airport,
        departure_time,
        count(*) OVER (
            PARTITION BY source_airport, time_bucket(INTERVAL 15 MINUTE, departure_time)
        ) AS in_slot,
        count(*) OVER (
            PARTITION BY source_airport ORDER BY epoch_us(departure_time)
            RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING
        ) AS in_span
    FROM routes
    WHERE source_airport <> '' AND departure_time IS NOT NULL
)
SELECT
    source_airport,
    CAST(departure_time AS DATE) AS departure_date,
    count(*) AS departures,
    max(in_slot) AS fullest_slot,
    first(departure_time ORDER BY in_span DESC, departure_time) AS peak_start,
    max(in_span) AS peak_departures
FROM counted
GROUP BY ALL
