SELECT line_id, {{route_id}} AS id, * EXCLUDE (line_id, batch_id, submitted_at)
FROM {{normalize_airports}}
