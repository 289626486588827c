"""Jobs that parse and validate raw events and assign route ids."""
