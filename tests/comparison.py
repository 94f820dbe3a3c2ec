"""Helpers for comparing Spark results against DuckDB."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from adgauge.plans.sql import load_sql
from adgauge.sources.catalog import INPUT_TABLES


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB, with the input tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that the schema and rows of `df` match the result of the named SQL query."""
    assert_same_table(df.toArrow(), run_sql(data_dir, load_sql(query_name)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order and rounding error in doubles."""
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), (actual_field, expected_field)
    assert actual.num_rows == expected.num_rows
    is_double = [pa.types.is_float64(field.type) for field in actual.schema]
    for actual_row, expected_row in zip(
        _sorted_rows(actual, is_double), _sorted_rows(expected, is_double)
    ):
        assert all(map(_values_match, actual_row, expected_row, is_double)), (
            actual_row,
            expected_row,
        )


def _sorted_rows(table: pa.Table, is_double: list[bool]) -> list[tuple]:
    sort_indices = sorted(range(len(is_double)), key=is_double.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is None, str(row[i])) for i in sort_indices]
    )


def _values_match(actual: object, expected: object, is_double: bool) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    tolerance = 1e-9 if is_double else 0
    both_nan = math.isnan(actual) and math.isnan(expected)
    return both_nan or math.isclose(
        actual, expected, rel_tol=tolerance, abs_tol=tolerance
    )
