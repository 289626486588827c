-- The net effect of each accepted list on each of its ids.
SELECT
    batch_id AS cause,
    max(submitted_at) OVER (PARTITION BY batch_id) AS made_at,
    id,
    first_value(airline) OVER lines AS airline,
    first_value(source_airport) OVER lines AS source_airport,
    first_value(destination_airport) OVER lines AS destination_airport,
    code_share,
    stops,
    equipment,
    first_value(departure_time) OVER lines AS departure_time
FROM {{incoming_lines}}
WINDOW lines AS (PARTITION BY batch_id, id ORDER BY line_id)
QUALIFY line_id = max(line_id) OVER (PARTITION BY batch_id, id)
    AND NOT bool_or(too_long) OVER (PARTITION BY batch_id)
