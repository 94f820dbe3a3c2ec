"""Tests for the subsequence kernel against its definition and the classifier on held-out texts."""

import math
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from adgauge.llm.queries import document_toxicity
from adgauge.llm.string_kernel import SubsequenceKernel
from adgauge.llm.tables import LABELS
from adgauge.llm.toxicity import ToxicityModel, add_toxicity, train_toxicity
from tests.builders import make_df
from tests.llm import corpus

# Mild insults used to build synthetic test sentences.
INSULTS = ["nitwit", "dunderhead", "scoundrel", "numbskull"]
LABEL_SCHEMA = "doc_id bigint, label int"


def make_sentence(seed, insult=None):
    words = corpus.generate_words(8, seed)
    words.insert(random.Random(seed).randrange(8), insult or "friend")
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_sentence(n, INSULTS[n // 2 % 4] if n % 2 else None) for n in range(1200)
    ]
    labels_df = make_df(spark, [(n, n % 2) for n in range(len(texts))], LABEL_SCHEMA)
    return train_toxicity(corpus.documents(spark, texts), labels_df)


@pytest.mark.parametrize("length", [2, 3, 4])
def test_kernel_matches_cosine_similarity_of_gap_weighted_subsequences(length):
    def extract_features(word):
        padded, weights = f"^{word}$", Counter()
        for indices in combinations(range(len(padded)), length):
            weights["".join(padded[i] for i in indices)] += 0.6 ** (
                indices[-1] - indices[0]
            )
        norm = math.hypot(*weights.values())
        return {subseq: weight / norm for subseq, weight in weights.items()}

    def cosine(left, right):
        return sum(
            weight * extract_features(right).get(subseq, 0)
            for subseq, weight in extract_features(left).items()
        )

    landmarks = ["banana", "été", "cat"]
    words = ["banana", "bandana", "", "a", "cart", "ééé", "猫"]
    kernel = SubsequenceKernel(landmarks, length, decay=0.6, degree=2)
    expected = [
        [cosine(word, landmark) ** 2 for landmark in landmarks] for word in words
    ]
    assert np.allclose(kernel(words), expected, atol=1e-5)
    embeddings = kernel(landmarks) @ kernel.whitening()
    assert np.allclose(embeddings @ embeddings.T, kernel(landmarks), atol=1e-5)


def test_flags_obfuscated_insults_but_not_similar_benign_words(spark, model):
    reformatted = ["NITWIT", "n.i.t.w.i.t", "n i t w i t", "scoun-drel"]
    obfuscated = [*reformatted, "nitxwit", "dunnderhead", "numbskul"]
    benign = [
        "knit",
        "wit",
        "thunder",
        "ahead",
        "sound",
        "number",
        "skill",
        "a b c d e",
    ]
    texts = [
        make_sentence(5000 + n, word) for n, word in enumerate([*obfuscated, *benign])
    ]
    rows = corpus.collect_by_doc_id(add_toxicity(corpus.documents(spark, texts), model))
    assert [row.predicted for row in rows] == [1] * len(obfuscated) + [0] * len(benign)


def test_scores_edge_case_texts_without_truncation(spark, model):
    texts = [*corpus.EDGE_CASE_TEXTS, f"{corpus.EDGE_CASE_TEXTS[-1]} You nitwit."]
    *clean_rows, toxic_row = corpus.collect_by_doc_id(
        add_toxicity(corpus.documents(spark, texts), model)
    )
    assert [row.score for row in clean_rows[:3]] == [0, 0, 0]
    assert all(
        0 <= row.score < 0.5 and row.n_toxic_sentences == 0 for row in clean_rows
    )
    assert toxic_row.n_toxic_sentences == 1


def test_held_out_recall_and_false_positive_rate(spark, large_sample_dir):
    scored_df = document_toxicity(spark, large_sample_dir).filter("held_out")
    rows = scored_df.join(LABELS.read(spark, large_sample_dir), "doc_id").collect()
    confusion_matrix = Counter((row.toxic, row.predicted) for row in rows)
    assert confusion_matrix[1, 1] > 0.88 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (2, 1)], [(1, 0), (2, None), (None, 1)]]
)
def test_predicts_non_toxic_when_training_lacks_a_class(spark, labels):
    docs = corpus.make_edge_case_documents(spark, "label", "score", "predicted")
    result = add_toxicity(
        docs, train_toxicity(docs, make_df(spark, labels, LABEL_SCHEMA))
    )
    corpus.assert_rows_and_extras_pass_through(result)
    assert {(row.score, row.predicted) for row in result.collect()} == {(0, 0)}


def test_scoring_batch_does_not_copy_word_cache():
    scorer = ToxicityModel(
        SubsequenceKernel(INSULTS, 3, 0.85, 8), np.ones(4), bias=-1.0
    )
    scorer.score(pa.array([" ".join(map("".join, product("abcdefghij", repeat=5)))]))
    get_allocated_bytes = pa.default_memory_pool().total_bytes_allocated
    bytes_before = get_allocated_bytes()
    scorer.score(pa.array(["abcde jihgf."]))
    assert get_allocated_bytes() - bytes_before < 100_000
