"""Sources and sinks: landed tables, topics (Kafka or files) and output tables."""
