SELECT
    seq, airline, source_airport, destination_airport, code_share, stops, equipment, departure_time
FROM {{screened_log}}
WHERE reason IS NULL OR reason = 'too_long'
