SELECT * EXCLUDE (defaulted, arrived_at) FROM {{rekey_by_identity}}
