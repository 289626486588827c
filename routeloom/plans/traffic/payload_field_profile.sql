WITH payloads AS (SELECT DISTINCT msg_value FROM route_events),
members AS (
    SELECT msg_value, member.key, member.type FROM {{payload_objects}}, json_each(object) AS member
)
SELECT
    key AS field_name,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type)
    END AS json_type,
    key IN ('airline', 'sourceAirport', 'destinationAirport', 'codeShare', 'stops', 'equipment',
            'departureTime') AS known,
    count(*) AS payloads,
    min(arrived_at) AS first_seen,
    max(arrived_at) AS last_seen
FROM route_events
JOIN members USING (msg_value)
GROUP BY ALL
