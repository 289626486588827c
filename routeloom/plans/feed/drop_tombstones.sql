SELECT * FROM route_feed WHERE msg_value IS NOT NULL
