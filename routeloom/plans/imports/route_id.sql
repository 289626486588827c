-- The id of the route in the current row, with its time as it is.
left(sha256(concat(
    airline, '|',
    upper(replace(source_airport, 'ß', 'SS')), '|',
    upper(replace(destination_airport, 'ß', 'SS')), '|',
    CASE
        WHEN microsecond(departure_time) = 0 THEN strftime(departure_time, '%Y-%m-%dT%H:%M')
        WHEN microsecond(departure_time) % 1000000 = 0
            THEN strftime(departure_time, '%Y-%m-%dT%H:%M:%S')
        WHEN microsecond(departure_time) % 1000 = 0
            THEN strftime(departure_time, '%Y-%m-%dT%H:%M:%S.%g')
        ELSE strftime(departure_time, '%Y-%m-%dT%H:%M:%S.%f')
    END
)), 32)
