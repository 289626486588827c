SELECT seq, id AS msg_key, {{route_json}} AS msg_value FROM {{rekey_by_identity}}
