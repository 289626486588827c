SELECT id, breach[1] AS rule, breach[2] AS column_name, count(*) AS bad_rows
FROM (SELECT id, unnest(breaches) AS breach FROM {{checked_replica}})
GROUP BY ALL
UNION ALL
SELECT id, 'primary_key', 'id', count(*) FROM routes_replica GROUP BY id HAVING count(id) > 1
