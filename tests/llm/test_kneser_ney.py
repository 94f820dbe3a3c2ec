"""Test the distributed Kneser-Ney model against a recursive reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest

from adgauge.llm import ngram_join
from adgauge.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    add_perplexity,
    flag_low_perplexity,
    train_kneser_ney,
)
from adgauge.llm.tables import DOCUMENTS, LABELS, is_held_out, sample_labelled_documents
from adgauge.operators.skew import MIN_SLICE_ROWS_KEY
from tests.builders import make_df, collect_sorted_rows
from tests.llm import corpus


class ReferenceKneserNey:
    """Interpolated modified Kneser-Ney, implemented directly from its definition."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for context_len in reversed(range(order)):
            n = Counter(counts.values())
            self.discounts[context_len] = FALLBACK_DISCOUNTS
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = (
                    1 - 2 * y * n[2] / n[1],
                    2 - 3 * y * n[3] / n[2],
                    3 - 4 * y * n[4] / n[3],
                )
                self.discounts[context_len] = (
                    estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS
                )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        tokens = ["START"] * (self.order - 1) + corpus.reference_words(text) + ["END"]
        return zip(*(tokens[i:] for i in range(self.order)))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        word_counts = self.followers[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        if not word_counts:
            return lower_order_prob
        discounts = (0, *self.discounts[len(ngram) - 1])
        count = word_counts.get(ngram[-1], 0)
        discounted_mass = sum(
            discounts[min(word_count, 3)] for word_count in word_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + discounted_mass * lower_order_prob
        ) / sum(word_counts.values())

    def log_probability(self, text):
        counts = Counter(self.ngrams(text))
        return sum(
            count * math.log10(self.probability(ngram))
            for ngram, count in counts.items()
        )


def zipf_text(seed):
    rng = random.Random(seed)
    return " ".join(
        f"Word{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(60))
    )


@pytest.mark.parametrize(("order", "slot_bits"), [(1, 21), (3, 21), (3, 1), (4, 7)])
def test_scores_match_reference_regardless_of_slot_bits(
    spark, monkeypatch, set_conf, order, slot_bits
):
    monkeypatch.setattr(ngram_join, "MAX_SLOT_BITS", slot_bits)
    set_conf(MIN_SLICE_ROWS_KEY, 100)
    train_texts = [*map(zipf_text, range(150)), *corpus.EDGE_CASE_TEXTS[:-1]]
    eval_texts = [
        *map(zipf_text, range(140, 200)),
        *corpus.EDGE_CASE_TEXTS[:-1],
        corpus.prose(3000, seed=6),
    ]
    model = train_kneser_ney(corpus.documents(spark, train_texts), order)
    reference = ReferenceKneserNey(train_texts, order)
    vocabulary = [*reference.followers[()], "unknown"]
    context = ("word1",) * (order - 1)
    assert sum(
        reference.probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)
    rows = corpus.collect_by_doc_id(
        add_perplexity(corpus.documents(spark, eval_texts), model)
    )
    for text, row in zip(eval_texts, rows, strict=True):
        assert row.n_tokens == len(corpus.reference_words(text)) + 1
        assert row.log_probability == pytest.approx(reference.log_probability(text))
        assert row.perplexity == pytest.approx(
            10 ** (-row.log_probability / row.n_tokens)
        )


def test_perplexity_threshold_is_a_per_language_quantile(spark):
    by_language = {
        "en": [1, 2, 3, 4],
        "de": [10, 20, 20, 40],
        None: [500, 600, None],
        "fr": [None],
    }
    rows = [(lang, value) for lang, values in by_language.items() for value in values]
    flagged_df = flag_low_perplexity(
        make_df(spark, rows, "lang string, perplexity double"), keep_share=0.5
    )
    expected = [(None, 500), ("de", 10), ("de", 20), ("de", 20), ("en", 1), ("en", 2)]
    assert (
        collect_sorted_rows(flagged_df.filter("kept"), "lang", "perplexity") == expected
    )
    assert flagged_df.filter("NOT kept").count() == len(rows) - len(expected)


def test_perplexity_separates_held_out_documents_by_quality(spark, large_sample_dir):
    docs, labels = (
        table.read(spark, large_sample_dir) for table in (DOCUMENTS, LABELS)
    )
    labelled_df = docs.join(labels, "doc_id")
    model = train_kneser_ney(labelled_df.filter("quality = 1").filter(~is_held_out(2)))
    flagged_df = flag_low_perplexity(
        add_perplexity(labelled_df.filter(is_held_out(2)), model)
    )
    keep_rates = dict(
        flagged_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.4


def test_labelled_sample_respects_row_and_character_limits(spark):
    docs = corpus.documents(spark, [None, *["ten chars."] * 40])
    rows = [
        *((doc_id, doc_id % 2) for doc_id in range(30)),
        (1, 1),
        (None, 1),
        (35, None),
        (36, 7),
    ]
    labels = make_df(spark, rows, "doc_id bigint, label int")
    assert sample_labelled_documents(docs.union(docs), labels, 100, 1000).count() == 29
    assert (
        sample_labelled_documents(docs, labels, 4, 1000).filter("label = 1").count()
        == 4
    )
    assert sample_labelled_documents(docs, labels, 100, 59).count() == 5


def test_handles_edge_case_rows_and_empty_model(spark):
    conflicting_cols = ("kept", "weight", "count", "step", "n_found", "perplexity")
    docs = corpus.make_edge_case_documents(spark, *conflicting_cols)
    result = flag_low_perplexity(add_perplexity(docs, train_kneser_ney(docs, order=2)))
    corpus.assert_rows_and_extras_pass_through(result)
    empty_model = train_kneser_ney(corpus.documents(spark, []), order=2)
    assert {row.perplexity for row in add_perplexity(docs, empty_model).collect()} == {
        1
    }
