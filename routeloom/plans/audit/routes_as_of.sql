WITH asked AS (
    SELECT DISTINCT id, 'then' AS side, TIMESTAMP '2025-02-10' AS instant FROM routes_aud
)
SELECT
    id, rev, airline, source_airport, destination_airport, code_share, stops, equipment,
    departure_time
FROM {{states_at}}
