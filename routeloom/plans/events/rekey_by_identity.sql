SELECT
    seq, id, airline, source_airport, destination_airport, code_share, stops, equipment,
    departure_time, defaulted, arrived_at
FROM {{log_records}}
