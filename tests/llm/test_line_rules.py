"""Tests for line-level cleaning: individual rules, document filtering and threshold boundaries."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from adgauge.llm.line_rules import LineRules, clean_lines
from adgauge.llm.tables import DOCUMENTS, LABELS
from tests.llm import corpus

BODY = corpus.prose(80, seed=4)
INVALID_LINES = {
    "Home | News | Sports | Contact.": (1, 0, 0),
    "Start » Shop » Shoes": (1, 0, 0),
    "This site uses cookies.": (0, 1, 0),
    "© 2024. ALL RIGHTS RESERVED.": (0, 1, 0),
    "a heading without an end": (0, 0, 1),
    "version 2.0 is out": (0, 0, 1),
    "BUY!! NOW!! CHEAP!!": (0, 0, 1),
    "win*** big$$$ today.": (0, 0, 1),
}
VALID_LINES = [
    "",
    "  ",
    "They asked: «Why?»",
    "If a > b, stop.",
    "It ends. And goes on",
    "你好。再见",
]


def test_each_rule_removes_only_matching_lines(spark):
    lines = [*INVALID_LINES, *VALID_LINES]
    rows = corpus.collect_by_doc_id(
        clean_lines(corpus.documents(spark, (f"{x}\n{BODY}" for x in lines)))
    )
    for line, row in zip(lines, rows, strict=True):
        violations = (
            row.n_navigation_lines,
            row.n_boilerplate_lines,
            row.n_punctuation_lines,
        )
        assert violations == INVALID_LINES.get(line, (0, 0, 0)), line
        assert row.cleaned_text == (BODY if line in INVALID_LINES else row.text)
        assert row.kept


def test_max_lost_share_is_inclusive(spark):
    valid_line = "a b c d e f g h i j."
    docs = corpus.documents(
        spark, [f"{valid_line}\n{'z' * n_chars}" for n_chars in (20, 21)]
    )
    rows = corpus.collect_by_doc_id(clean_lines(docs, LineRules(max_lost_share=0.5)))
    assert [(row.lost_share, row.base_failed, row.kept) for row in rows] == [
        (0.5, False, True),
        (21 / 41, False, False),
    ]


def test_allows_up_to_20_percent_of_words_in_repeated_ngrams(spark):
    texts = [
        f"a b c d e {' '.join(map(str, range(n)))} a b c d e end." for n in (39, 38)
    ]
    rows = corpus.collect_by_doc_id(
        clean_lines(corpus.documents(spark, [*texts, "x " * 6 + "A b c d."]))
    )
    assert [(row.n_words, row.n_repeat_words, row.kept) for row in rows] == [
        (50, 10, True),
        (49, 10, False),
        (10, 6, False),
    ]


def test_filter_matches_quality_labels_without_udf_or_shuffle(spark, sample_dir):
    cleaned_df = clean_lines(DOCUMENTS.read(spark, sample_dir))
    corpus.assert_no_udf_or_shuffle(cleaned_df.filter("kept"))
    rows = (
        cleaned_df.join(LABELS.read(spark, sample_dir), "doc_id")
        .filter("NOT base_failed")
        .collect()
    )
    assert sum(row.kept == bool(row.quality) for row in rows) >= 0.99 * len(rows)


def test_handles_edge_case_rows(spark):
    result = clean_lines(
        corpus.make_edge_case_documents(spark, "kept", "N_WORDS", "line", "fault")
    )
    corpus.assert_rows_and_extras_pass_through(result)
    null_row = result.filter("text IS NULL").first()
    assert (
        null_row.cleaned_text,
        null_row.n_words,
        null_row.lost_share,
        null_row.kept,
    ) == ("", 0, 0, False)


@pytest.mark.parametrize("colliding", [False, True])
def test_repeated_word_count_is_exact_despite_hash_collisions(
    spark, monkeypatch, colliding
):
    def count_repeated_words(words):
        ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = Counter(ngrams)
        return len(
            {
                i + n
                for i, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for n in range(5)
            }
        )

    if colliding:
        monkeypatch.setattr(F, "xxhash64", lambda *cols: lit(-1).cast("bigint"))
    word_lists = [
        random.Random(size).choices(["a", "ab", "é"], k=size) for size in range(120)
    ]
    rows = corpus.collect_by_doc_id(
        clean_lines(corpus.documents(spark, map(" ".join, word_lists)))
    )
    assert [row.n_repeat_words for row in rows] == list(
        map(count_repeated_words, word_lists)
    )
