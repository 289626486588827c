SELECT line_id, {{route_id}} AS id FROM route_imports
