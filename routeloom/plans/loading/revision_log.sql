WITH stored AS (FROM routes), incoming AS {{incoming_lists}}
SELECT
    cause AS batch_id,
    cause - (SELECT min(cause) FROM incoming)
        + (SELECT coalesce(max(rev), 0) + 1 FROM revinfo) AS rev,
    epoch_ms(date_trunc('millisecond', max(updated_at))) AS revtstmp,
    'system' AS username,
    count(*) FILTER (revtype = 0) AS inserted,
    count(*) FILTER (revtype = 1) AS updated
FROM {{applied_changes}}
GROUP BY cause
