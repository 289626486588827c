SELECT * REPLACE (time_bucket(INTERVAL 15 MINUTE, departure_time) AS departure_time)
FROM route_imports
