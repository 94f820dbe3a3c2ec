"""Batch jobs. Each writes its tables to subdirectories of an output directory and can be rerun."""
