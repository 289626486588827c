SELECT
    CAST(arrived_at AS DATE) AS arrival_date,
    count(*) AS received,
    count(*) FILTER (reason = 'blank') AS blank,
    count(*) FILTER (msg_value IS NULL) AS tombstones,
    count(*) FILTER (reason <> 'blank') AS rejected,
    count(*) FILTER (reason IS NULL) AS accepted,
    count(*) FILTER (reason IS NULL AND departure_time IS NULL) AS defaulted,
    count(*) FILTER (reason IS NULL AND minute(departure_time) % 15 <> 0) AS floored
FROM {{screened_log}}
GROUP BY ALL
