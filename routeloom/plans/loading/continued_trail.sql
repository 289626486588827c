-- The stored history with its revisions, and what the log adds to it, for the routes in "stored".
WITH incoming AS {{incoming_records}}
SELECT *, false AS is_new, rev AS place
FROM routes_aud
JOIN revinfo USING (rev)
WHERE id NOT IN {{refused_ids}}
UNION ALL BY NAME
SELECT
    *,
    CAST(floor(epoch_us(updated_at) / 1000) AS BIGINT) AS revtstmp,
    'system' AS username,
    true AS is_new,
    cause AS place
FROM {{applied_changes}}
