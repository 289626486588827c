WITH stored AS (FROM routes), incoming AS {{incoming_lists}}
FROM {{upserted_table}}
