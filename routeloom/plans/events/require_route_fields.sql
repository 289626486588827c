SELECT
    seq,
    id,
    'missing_required' AS reason,
    concat_ws(
        ',',
        if(regexp_full_match(coalesce(airline, ''), blank), 'airline', NULL),
        if(regexp_full_match(coalesce(source_airport, ''), blank), 'sourceAirport', NULL),
        if(regexp_full_match(coalesce(destination_airport, ''), blank), 'destinationAirport', NULL)
    ) AS missing
FROM (SELECT *, {{blank_pattern}} AS blank FROM {{log_records}})
WHERE missing <> ''
