SELECT
    seq AS cause, arrived_at AS made_at, id, airline, stored_source AS source_airport,
    stored_destination AS destination_airport, code_share, stops, equipment, departure_time
FROM {{log_records}}
