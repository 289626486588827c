SELECT * REPLACE (
    coalesce(departure_time, CAST(submitted_at AS DATE) + TIME '06:00') AS departure_time
)
FROM route_imports
