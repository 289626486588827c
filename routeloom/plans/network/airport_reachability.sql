WITH RECURSIVE links AS (SELECT DISTINCT source, target FROM {{flights_between_airports}}),
walks (airport, legs, reached_from) AS (
    SELECT 'XBPJF', 0, CAST(NULL AS VARCHAR)
    UNION
    SELECT target, legs + 1, source
    FROM walks
    JOIN links ON source = airport
    -- No shortest walk leaves an airport twice.
    WHERE legs < (SELECT count(DISTINCT source) FROM links)
)
FROM walks
QUALIFY row_number() OVER (PARTITION BY airport ORDER BY legs, reached_from) = 1
