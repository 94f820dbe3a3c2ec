"""Predefined queries that run the library's jobs and analyses on a data directory.

Each query takes a SparkSession and the directory containing the input tables. Queries that write
tables use a new directory under `spark.checkpoint.dir`. The accompanying `.sql` files are DuckDB
reference implementations; the tests compare the results of both.
"""
