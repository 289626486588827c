"""Jobs that validate and repair the routes table and its replicas."""
