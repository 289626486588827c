WITH stored AS (FROM routes WHERE false), incoming AS {{incoming_records}}
SELECT
    cause AS seq, id, if(revtype = 0, 'new', 'changed') AS change_kind, code_share, stops,
    equipment, version
FROM {{applied_changes}}
