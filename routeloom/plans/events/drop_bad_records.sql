SELECT * FROM route_events SEMI JOIN {{parse_routes}} USING (seq)
