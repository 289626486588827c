WITH stored AS (FROM routes),
incoming AS (
    SELECT *, line_id AS cause, submitted_at AS made_at FROM {{incoming_lines}} WHERE NOT too_long
)
FROM {{upserted_table}}
