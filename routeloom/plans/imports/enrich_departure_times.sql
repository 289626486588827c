SELECT
    line_id,
    given_time,
    coalesce(floored, CAST(submitted_at AS DATE) + TIME '06:00') AS departure_time,
    CASE
        WHEN given_time IS NULL THEN 'defaulted'
        WHEN given_time = floored THEN 'kept'
        ELSE 'floored'
    END AS action
FROM (
    SELECT *, departure_time AS given_time, time_bucket(INTERVAL 15 MINUTE, given_time) AS floored
    FROM route_imports
)
