"""Batch queries for count windows and the engagement report."""
