-- The accepted rows of "log", enriched and keyed. DuckDB's upper() does not expand the sharp s.
WITH enriched AS (
    SELECT
        * REPLACE (
            coalesce(
                time_bucket(INTERVAL 15 MINUTE, departure_time),
                CAST(arrived_at AS DATE) + TIME '06:00'
            ) AS departure_time
        ),
        screened.departure_time IS NULL AS defaulted,
        upper(replace(source_airport, 'ß', 'SS')) AS stored_source,
        upper(replace(destination_airport, 'ß', 'SS')) AS stored_destination
    FROM {{screened_events}} AS screened
    WHERE reason IS NULL
)
SELECT
    *,
    left(sha256(concat(
        airline, '|', stored_source, '|', stored_destination, '|',
        strftime(departure_time, '%Y-%m-%dT%H:%M')
    )), 32) AS id
FROM enriched
