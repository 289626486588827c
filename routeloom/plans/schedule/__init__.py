"""Jobs that analyze the stored routes as a flight schedule."""
