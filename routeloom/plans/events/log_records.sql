WITH log AS (FROM route_events)
FROM {{keyed_records}}
