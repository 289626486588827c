WITH stored AS (FROM routes), incoming AS {{incoming_records}}
FROM {{upserted_table}}
