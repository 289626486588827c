SELECT
    time_bucket(INTERVAL 15 MINUTE, arrived_at) - to_minutes(minutes_back) AS window_start,
    count(*) AS received,
    count(*) FILTER (reason = 'blank') AS blank,
    count(*) FILTER (reason <> 'blank') AS rejected,
    count(*) FILTER (reason IS NULL) AS accepted,
    rejected * 10 > received AS alert
FROM (SELECT arrived_at, reason, unnest([0, 15, 30, 45]) AS minutes_back FROM {{screened_log}})
GROUP BY window_start
