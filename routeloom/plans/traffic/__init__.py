"""Jobs that report on incoming event traffic."""
