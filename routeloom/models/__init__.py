"""Models trained on the tables. Training and scoring both run as Spark jobs."""
