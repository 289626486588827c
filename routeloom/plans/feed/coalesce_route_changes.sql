SELECT
    id AS msg_key,
    date_trunc('second', arrived_at) AS interval_start,
    max(seq) AS seq,
    arg_max({{route_json}}, seq) AS msg_value,
    count(*) AS merged
FROM {{rekey_by_identity}}
GROUP BY ALL
