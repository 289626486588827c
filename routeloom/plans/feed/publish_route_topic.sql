SELECT
    msg_key AS key,
    row_number() OVER (PARTITION BY msg_key ORDER BY seq) AS position,
    msg_value AS value
FROM {{publish_route_changes}}
