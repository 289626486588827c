-- The route in the current row in the wire format. Patching an empty object drops null members.
CAST(json_merge_patch('{}', json_object(
    'airline', airline,
    'sourceAirport', source_airport,
    'destinationAirport', destination_airport,
    'codeShare', code_share,
    'stops', stops,
    'equipment', equipment,
    'departureTime', strftime(departure_time, '%Y-%m-%d %H:%M')
)) AS VARCHAR)
