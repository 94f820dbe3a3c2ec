"""Test one-permutation hash fingerprints against exact Jaccard similarity."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from adgauge.llm.fingerprints import OnePermutationHash, add_fingerprints
from adgauge.llm.tables import DOCUMENTS
from tests.builders import make_df
from tests.llm import corpus


def compute_similarities(spark, pairs, hasher=OnePermutationHash()):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    df = make_df(spark, rows, "doc_id int, a string, b string")
    df = add_fingerprints(add_fingerprints(df, hasher, "a", "a"), hasher, "b", "b")
    similarity_df = df.select("doc_id", hasher.likeness(col("a"), col("b")))
    return [similarity for _, similarity in corpus.collect_by_doc_id(similarity_df)]


@pytest.mark.parametrize(("bits", "n_words"), [(1, 600), (4, 600), (4, 14), (16, 100)])
def test_jaccard_estimate_is_unbiased_for_dense_and_sparse_bins(spark, bits, n_words):
    pairs, exact_jaccard = [], []
    for seed in range(120):
        words = corpus.generate_words(n_words, seed)
        n_shared = n_words * (seed % 12) // 11
        new_suffix = corpus.generate_words(n_words - n_shared, 999 + seed)
        pair = " ".join(words), " ".join(words[:n_shared] + new_suffix)
        shingles_a, shingles_b = (corpus.shingles(text, 5) for text in pair)
        pairs.append(pair)
        exact_jaccard.append(
            len(shingles_a & shingles_b) / len(shingles_a | shingles_b)
        )
    errors = (
        np.array(compute_similarities(spark, pairs, OnePermutationHash(bits=bits)))
        - exact_jaccard
    )
    assert abs(errors.mean()) < 0.015
    assert errors.std() < (0.06 if bits == 1 else 0.035)


def test_similarity_of_edge_case_texts(spark):
    long_text = corpus.EDGE_CASE_TEXTS[-1]
    equivalent = [
        *((text, text) for text in corpus.EDGE_CASE_TEXTS),
        (None, " \n"),
        ("A  b\nC", "a b c"),
    ]
    dissimilar = [("", "word"), ("one", "two"), ("É", "é"), ("a b", "b a")]
    *results, half_overlap = compute_similarities(
        spark, [*equivalent, *dissimilar, (long_text, long_text[: len(long_text) // 2])]
    )
    assert results[: len(equivalent)] == [1.0] * len(equivalent)
    assert all(0 <= similarity < 0.07 for similarity in results[len(equivalent) :])
    assert half_overlap == pytest.approx(0.5, abs=0.1)


def test_handles_edge_case_rows_and_empty_input(spark):
    result = add_fingerprints(corpus.make_edge_case_documents(spark, "fingerprint"))
    corpus.assert_rows_and_extras_pass_through(result)
    assert {len(bytes.fromhex(row.fingerprint)) for row in result.collect()} == {
        256 * 4 // 8
    }
    assert add_fingerprints(corpus.documents(spark, [])).collect() == []


def test_plan_has_no_udf_or_shuffle(spark, sample_dir):
    corpus.assert_no_udf_or_shuffle(add_fingerprints(DOCUMENTS.read(spark, sample_dir)))
