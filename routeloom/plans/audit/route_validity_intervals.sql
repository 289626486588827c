SELECT
    id, rev, airline, source_airport, destination_airport, code_share, stops, equipment,
    departure_time,
    epoch_ms(revtstmp) AS valid_from,
    lead(valid_from) OVER by_rev AS valid_to,
    lead(rev) OVER by_rev AS next_rev,
    next_rev IS NULL AS is_current
FROM routes_aud
LEFT JOIN revinfo USING (rev)
WINDOW by_rev AS (PARTITION BY id ORDER BY rev)
QUALIFY revtype IS DISTINCT FROM 2
