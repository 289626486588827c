SELECT
    id, seq, airline, source_airport, destination_airport, code_share, stops, equipment,
    departure_time, count(*) OVER (PARTITION BY id) AS deliveries
FROM {{log_records}}
QUALIFY seq = max(seq) OVER (PARTITION BY id)
