-- The whole row after each insert and real change that "incoming" makes to "stored".
WITH compared AS (
    SELECT
        incoming.*,
        known AS old_row,
        first_value(incoming) OVER by_cause AS first_row,
        CASE
            WHEN row_number() OVER by_cause > 1
                THEN lag((incoming.code_share, incoming.stops, incoming.equipment)) OVER by_cause
            WHEN known.id IS NOT NULL THEN (known.code_share, known.stops, known.equipment)
        END AS state_before
    FROM incoming
    LEFT JOIN stored AS known ON known.id = incoming.id
    WINDOW by_cause AS (PARTITION BY incoming.id ORDER BY cause)
),
changes AS (
    SELECT *, old_row.id IS NULL AS is_new
    FROM compared
    WHERE state_before IS DISTINCT FROM (code_share, stops, equipment)
)
SELECT
    cause,
    id,
    CAST(state_before IS NOT NULL AS SMALLINT) AS revtype,
    if(is_new, first_row.airline, old_row.airline) AS airline,
    if(is_new, first_row.source_airport, old_row.source_airport) AS source_airport,
    if(is_new, first_row.destination_airport, old_row.destination_airport) AS destination_airport,
    code_share,
    stops,
    equipment,
    if(is_new, first_row.departure_time, old_row.departure_time) AS departure_time,
    if(is_new, first_row.made_at, old_row.created_at) AS created_at,
    made_at AS updated_at,
    if(is_new, 'system', old_row.created_by) AS created_by,
    'system' AS updated_by,
    if(is_new, -1, old_row.version) + row_number() OVER (PARTITION BY id ORDER BY cause) AS version
FROM changes
