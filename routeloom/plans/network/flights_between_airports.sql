SELECT id, source_airport AS source, destination_airport AS target, departure_time
FROM routes
WHERE source <> '' AND target <> '' AND source <> target
