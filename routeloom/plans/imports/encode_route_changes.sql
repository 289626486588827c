SELECT line_id, {{route_json}} AS msg_value FROM route_imports
