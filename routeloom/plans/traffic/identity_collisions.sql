SELECT
    id,
    if(
        count(DISTINCT (concat(airline), concat(stored_source), concat(stored_destination))) > 1,
        'separator', 'null_or_empty'
    ) AS cause,
    count(DISTINCT (airline, stored_source, stored_destination)) AS spellings,
    count(*) AS deliveries,
    min(seq) AS first_seq
FROM {{log_records}}
GROUP BY id
HAVING spellings > 1
