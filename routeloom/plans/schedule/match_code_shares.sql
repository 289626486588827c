SELECT
    sold.id,
    count(flown.id) OVER (PARTITION BY sold.id) AS candidates,
    flown.id AS operating_id,
    flown.airline AS operating_airline
FROM routes AS sold
LEFT JOIN routes AS flown
    ON flown.source_airport = nullif(sold.source_airport, '')
    AND flown.destination_airport = nullif(sold.destination_airport, '')
    AND flown.departure_time = sold.departure_time
    AND flown.code_share IS DISTINCT FROM 'Y'
    AND flown.airline <> ''
    AND flown.airline IS DISTINCT FROM sold.airline
WHERE sold.code_share = 'Y'
QUALIFY 1 = row_number() OVER (
    PARTITION BY sold.id ORDER BY (flown.equipment = sold.equipment) IS NOT TRUE, flown.id
)
