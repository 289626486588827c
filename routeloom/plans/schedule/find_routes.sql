SELECT * EXCLUDE (created_at, updated_at, created_by, updated_by)
FROM (
    SELECT 'airline' AS searched_by, * FROM routes WHERE airline = 'Z8PN'
    UNION ALL
    SELECT 'source', * FROM routes WHERE source_airport = upper('qpbss')
    UNION ALL
    SELECT 'destination', * FROM routes WHERE destination_airport = upper('xbpjf')
)
