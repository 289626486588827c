SELECT
    *,
    {{route_id}} AS id,
    greatest(
        0, length(airline), length(source_airport), length(destination_airport), length(code_share),
        length(equipment)
    ) > 255 AS too_long
FROM {{normalize_airports}}
