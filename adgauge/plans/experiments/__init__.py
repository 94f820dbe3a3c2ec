"""Latency experiments."""
