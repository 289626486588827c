FROM (
    SELECT *, 'routes' AS origin FROM routes
    UNION ALL
    SELECT * EXCLUDE (breaches), 'replica' FROM {{checked_replica}} WHERE len(breaches) = 0
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY
        version DESC, origin = 'replica', updated_at DESC, airline NULLS FIRST,
        source_airport NULLS FIRST, destination_airport NULLS FIRST, code_share NULLS FIRST, stops,
        equipment NULLS FIRST, departure_time NULLS FIRST, created_at, created_by NULLS FIRST,
        updated_by NULLS FIRST
)
