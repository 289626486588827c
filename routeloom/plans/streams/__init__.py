"""Jobs that run a streaming query until all available input is processed."""
