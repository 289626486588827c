-- The route fields and the first fault of each text in "payloads" that starts with a JSON object.
WITH members AS (
    SELECT
        msg_value,
        object,
        json_type(object, '$.stops') AS stops_type,
        regexp_replace(object ->> '$.stops', '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS stops_text,
        regexp_replace(
            object ->> '$.departureTime', '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'
        ) AS time_text
    FROM {{payload_objects}}
)
SELECT
    msg_value,
    object ->> '$.airline' AS airline,
    object ->> '$.sourceAirport' AS source_airport,
    object ->> '$.destinationAirport' AS destination_airport,
    object ->> '$.codeShare' AS code_share,
    CASE
        WHEN coalesce(stops_text, '') = '' THEN 0
        WHEN regexp_full_match(stops_text, '[+-]?[0-9]+') OR stops_type = 'DOUBLE'
            THEN TRY_CAST(trunc(CAST(stops_text AS DOUBLE)) AS INTEGER)
    END AS stops,
    object ->> '$.equipment' AS equipment,
    CASE
        WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d')
            AND time_text NOT LIKE '0000%'
            THEN try_strptime(time_text, '%Y-%m-%d %H:%M')
    END AS departure_time,
    CASE
        WHEN NOT list_has_all(
            ['airline', 'sourceAirport', 'destinationAirport', 'codeShare', 'stops', 'equipment',
             'departureTime'],
            json_keys(object)
        ) THEN 'unknown_field'
        WHEN list_has_any(
            json_type(object, ['$.airline', '$.sourceAirport', '$.destinationAirport',
                               '$.codeShare', '$.equipment']),
            ['OBJECT', 'ARRAY']
        ) THEN 'bad_field_type'
        WHEN stops IS NULL THEN 'bad_stops'
        WHEN departure_time IS NULL AND time_text <> '' THEN 'bad_departure_time'
    END AS fault
FROM members
