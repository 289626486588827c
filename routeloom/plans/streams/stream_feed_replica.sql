SELECT
    msg_key AS id, feed_seq, airline,
    upper(replace(source_airport, 'ß', 'SS')) AS source_airport,
    upper(replace(destination_airport, 'ß', 'SS')) AS destination_airport,
    code_share, stops, equipment, departure_time
FROM {{feed_state}}
WHERE status = 'route'
