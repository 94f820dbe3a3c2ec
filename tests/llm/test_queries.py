"""Tests for the built-in corpus queries: parity with reference SQL and empty input tables."""

import inspect
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from adgauge.llm import queries
from adgauge.llm.tables import DOCUMENTS, LABELS
from tests.builders import make_arrow_table
from tests.comparison import assert_same_table
from tests.llm.corpus import EDGE_CASE_TEXTS

QUERIES = [f for name, f in inspect.getmembers(queries) if name.startswith("document_")]
QUERIES_BY_STATEMENT = {
    "word_pair_components": queries.document_near_duplicates,
    "unigram_scores": queries.document_model_scores,
    "text_measures": queries.document_quality_rules,
}


def write_corpus(data_dir, texts) -> str:
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts, -3)]
    pq.write_table(
        make_arrow_table(rows, DOCUMENTS.schema), data_dir / "documents.parquet"
    )
    pq.write_table(make_arrow_table([], LABELS.schema), data_dir / "labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd"), EDGE_CASE_TEXTS)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("statement", QUERIES_BY_STATEMENT)
def test_matches_reference_sql(spark, request, statement, folder):
    data_dir = request.getfixturevalue(folder)
    sql = Path(queries.__file__).with_name(f"{statement}.sql").read_text()
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql).to_arrow_table()
    actual = QUERIES_BY_STATEMENT[statement](spark, data_dir).toArrow()
    assert_same_table(actual.select(range(expected.num_columns)), expected)


@pytest.mark.parametrize("query", QUERIES)
def test_runs_on_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, [])).collect() == []
