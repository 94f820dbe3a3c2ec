"""Data sources: stored tables, Kafka topics and file streams that simulate a topic."""
