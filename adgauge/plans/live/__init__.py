"""Queries that run the streaming jobs on the stored topic."""
