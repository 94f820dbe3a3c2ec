"""Queries on window summaries, category profiles and their rollups."""
