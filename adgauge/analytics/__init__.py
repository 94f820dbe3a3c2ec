"""Analyses of events, messages and reports. Each takes DataFrames and returns a DataFrame."""
