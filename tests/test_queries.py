"""Tests that compare the registered queries with their reference SQL."""

from pathlib import Path

import pytest

from adgauge.plans.registry import discover_queries
from adgauge.plans.sql import has_sql
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name, capsys):
    result_df = QUERIES[name](spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, name)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), awkward_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(spark, empty_dir, name):
    expected_row_counts = {"window_setting_sweep": 16, "latency_experiment": 4}
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_row_counts.get(
        name, 0
    )


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []
