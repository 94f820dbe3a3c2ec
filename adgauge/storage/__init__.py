"""Idempotent Parquet table writes that tolerate retried or interrupted runs."""
