"""Jobs that produce, read and maintain the change feed."""
