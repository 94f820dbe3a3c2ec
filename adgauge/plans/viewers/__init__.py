"""Viewer and audience queries."""
