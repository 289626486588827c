"""Jobs that load events or imports into the routes table and its audit trail."""
