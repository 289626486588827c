WITH stored AS (FROM routes WHERE false), incoming AS {{incoming_records}}
FROM {{upserted_table}}
