"""Event ingestion and validation."""
