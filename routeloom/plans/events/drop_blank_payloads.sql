SELECT * FROM route_events WHERE NOT regexp_full_match(msg_value, {{blank_pattern}})
