"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, expr

from adgauge.llm import near_duplicates
from adgauge.llm.minhash import MinHashConfig
from adgauge.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from adgauge.operators.skew import MIN_SLICE_ROWS_KEY
from tests.builders import collect_sorted_rows
from tests.llm import corpus
from tests.task_log import logged_tasks


def components_by_brute_force(texts, width):
    shingle_sets, labels = [corpus.shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


@pytest.mark.parametrize("width", [2, 5])
def test_matches_brute_force_on_chains_templates_and_threshold_boundaries(
    spark, monkeypatch, set_conf, width
):
    monkeypatch.setattr(near_duplicates, "FIRST_TIER", 4)
    monkeypatch.setattr(near_duplicates, "MEMBERS_PER_CELL", 4)
    set_conf(MIN_SLICE_ROWS_KEY, 40)
    extra_words = width - 1
    texts = [
        *(make_numbered_words("chain", 7 * step, 7 * step + 100) for step in range(12)),
        *(
            f"{make_numbered_words('page', 0, 80)} {make_numbered_words(f'own{n}-', 0, 6 + n % 14)}"
            for n in range(70)
        ),
        *(make_numbered_words("just", 0, size + extra_words) for size in (80, 100)),
        *(make_numbered_words("short", 0, size + extra_words) for size in (799, 1000)),
        *["copy of a copy"] * 50,
        *corpus.EDGE_CASE_TEXTS[:-1],
    ]
    random.Random(width).shuffle(texts)
    rows = corpus.collect_by_doc_id(
        near_duplicate_groups(corpus.documents(spark, texts), MinHashConfig(width))
    )
    assert [row.component_id for row in rows] == components_by_brute_force(texts, width)
    assert [row.n_shingles for row in rows] == [
        len(corpus.shingles(t, width)) for t in texts
    ]
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_shuffle_volume_is_linear_for_large_near_duplicate_group(spark, tmp_path):
    n_docs, config = 3000, MinHashConfig()
    docs = corpus.documents(
        spark, (f"{make_numbered_words('w', 0, 60)} own{n}" for n in range(n_docs))
    )
    with logged_tasks(spark, tmp_path) as tasks:
        assert collect_sorted_rows(drop_near_duplicates(docs, config), "doc_id") == [
            (0,)
        ]
    assert (
        sum(task.shuffled_out for task in tasks)
        < 4 * config.bands * n_docs
        < n_docs**2 / 4
    )


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_signatures_give_unbiased_jaccard_estimates(spark, bits):
    config = MinHashConfig(shingle_words=1, bits=bits)
    overlaps = range(10, 101, 2)
    texts = [
        make_numbered_words(f"w{n}-", 0, size) for n in overlaps for size in (100, n)
    ]
    sketches_df = config.sketch(corpus.documents(spark, texts))
    signature_pair = collect_list("signature").alias("s")
    pairs_df = sketches_df.groupBy(expr("doc_id div 2 AS doc_id")).agg(signature_pair)
    rows = corpus.collect_by_doc_id(
        pairs_df.select("doc_id", config.estimate(col("s")[0], col("s")[1]))
    )
    errors = np.array([row[1] for row in rows]) - np.array(overlaps) / 100
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.045


def test_handles_edge_case_rows(spark):
    docs = corpus.make_edge_case_documents(
        spark, "kept", "node", "root", "digest", "bucket"
    )
    assert collect_sorted_rows(near_duplicate_groups(docs)) == [
        (None, 0, None, True),
        (None, 1, None, True),
        (1, 26, 1, True),
        (1, 26, 1, True),
        (2, 26, 2, True),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (None, None, 1, 2)
    ]


@pytest.mark.parametrize("width", [1, 2, 5])
def test_sketches_distinguish_shingle_sets_without_higher_order_functions(spark, width):
    short_texts = [
        "a",
        "a a",
        "a b",
        "b a",
        "A\tb ",
        "ab",
        "a b a b a b a",
        "b a b a b a",
        "a \x00",
    ]
    texts = [*short_texts, *corpus.EDGE_CASE_TEXTS]
    sketches_df = MinHashConfig(shingle_words=width).sketch(
        corpus.documents(spark, texts)
    )
    rows = corpus.collect_by_doc_id(sketches_df)
    shingle_sets = [corpus.shingles(text, width) for text in texts]
    digests = [row.digest for row in rows]
    assert [row.n_shingles for row in rows] == list(map(len, shingle_sets))
    assert list(map(digests.index, digests)) == list(
        map(shingle_sets.index, shingle_sets)
    )
    assert "lambdafunction" not in corpus.executed_plan(sketches_df)


def test_sketch_handles_batch_without_words(spark):
    rows = MinHashConfig().sketch(corpus.documents(spark, [None, "", " \n"])).collect()
    assert [row.n_shingles for row in rows] == [0, 0, 0]
