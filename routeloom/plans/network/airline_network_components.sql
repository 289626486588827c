WITH RECURSIVE legs AS (
    FROM routes WHERE airline <> '' AND source_airport <> '' AND destination_airport <> ''
),
links (airline, airport, other) AS (
    SELECT airline, source_airport, destination_airport FROM legs
    UNION
    SELECT airline, destination_airport, source_airport FROM legs
),
connected AS (
    FROM links
    UNION
    SELECT connected.airline, connected.airport, links.other
    FROM connected
    JOIN links ON links.airline = connected.airline AND links.airport = connected.other
)
SELECT airline, airport, min(other) AS component, count(*) AS component_size
FROM connected
GROUP BY ALL
