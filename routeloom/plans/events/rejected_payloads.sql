SELECT seq, msg_key, msg_value, arrived_at, reason FROM {{screened_log}} WHERE reason <> 'blank'
