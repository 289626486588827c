"""Sources and sinks for files, durable tables, message brokers and relational databases."""
