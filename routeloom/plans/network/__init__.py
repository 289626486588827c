"""Jobs that analyze the stored routes as a graph of airports."""
