WITH stored AS (FROM routes), incoming AS {{incoming_records}}
SELECT
    cause AS seq,
    id,
    cause - (SELECT min(cause) FROM incoming) + 1 + coalesce(
        greatest((SELECT max(rev) FROM revinfo), (SELECT max(rev) FROM routes_aud)), 0
    ) AS rev,
    * EXCLUDE (cause, id)
FROM {{applied_changes}}
