SELECT *, expected_id IN (SELECT id FROM routes) AS taken
FROM (SELECT id, {{route_id}} AS expected_id FROM routes)
WHERE id <> expected_id
