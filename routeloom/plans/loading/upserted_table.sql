-- "stored" after "incoming" was applied to it.
FROM (FROM stored UNION ALL SELECT * EXCLUDE (cause, revtype) FROM {{applied_changes}})
QUALIFY version = max(version) OVER (PARTITION BY id)
