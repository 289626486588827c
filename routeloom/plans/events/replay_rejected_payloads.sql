WITH rejected AS {{rejected_payloads}},
payloads AS (SELECT DISTINCT msg_value FROM rejected),
objects AS {{payload_objects}},
wire_names (name) AS (
    VALUES ('airline'), ('sourceAirport'), ('destinationAirport'), ('codeShare'), ('stops'),
        ('equipment'), ('departureTime')
),
members AS (
    SELECT
        msg_value,
        name,
        CASE
            WHEN name = 'departureTime' AND member.type = 'VARCHAR' THEN to_json(regexp_replace(
                member.value ->> '$', '^\s*(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d)(:[0-5]\d)?\s*$', '\1 \2'
            ))
            ELSE member.value
        END AS spelled
    FROM objects, json_each(object) AS member
    JOIN wire_names ON lower(name) = lower(replace(member.key, '_', ''))
),
repairs AS (
    SELECT msg_value, concat('{', string_agg('"' || name || '":' || spelled, ','), '}') AS repaired
    FROM objects
    LEFT JOIN members USING (msg_value)
    GROUP BY msg_value
    HAVING count(name) = count(DISTINCT name)
),
log AS (
    SELECT seq, reason AS old_reason, repaired AS msg_value, arrived_at
    FROM rejected
    JOIN repairs USING (msg_value)
)
SELECT
    seq, old_reason, id, airline, source_airport, destination_airport, code_share, stops, equipment,
    departure_time
FROM {{keyed_records}}
