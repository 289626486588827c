WITH rekeyed AS (
    SELECT *, {{route_id}} AS new_id
    FROM (SELECT * REPLACE (date_trunc('hour', departure_time) AS departure_time) FROM routes)
)
SELECT
    new_id AS id, rekeyed.id AS kept_id, airline, source_airport, destination_airport, code_share,
    stops, equipment, departure_time, min(created_at) OVER together AS created_at, updated_at,
    count(*) OVER together AS merged
FROM rekeyed
WINDOW together AS (PARTITION BY new_id)
QUALIFY row_number() OVER (together ORDER BY updated_at DESC, rekeyed.id) = 1
