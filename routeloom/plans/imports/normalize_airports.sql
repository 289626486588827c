SELECT * REPLACE (
    upper(replace(source_airport, 'ß', 'SS')) AS source_airport,
    upper(replace(destination_airport, 'ß', 'SS')) AS destination_airport
)
FROM route_imports
