"""Line-level cleaning: remove lines that fail a rule, then flag documents by how much was removed.

All logic uses row-level column expressions, so there is no shuffle and no Python on executors.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import itemgetter, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from adgauge.llm.expressions import (
    WORD_PATTERN,
    bind_once,
    text_or_empty,
    windows,
    with_struct_fields,
    words,
)

# Phrases that identify a short line as site boilerplate rather than content.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "share this page",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)

_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*+(?!\S)|[。！？]"""
_SYMBOL_RUN_PATTERN = r"[#*$%&^~=_!?]{2,}"
_MENU_SEPARATOR_CHARS = "|>»›·•"
_MENU_SEPARATOR_PATTERN = rf"[{_MENU_SEPARATOR_CHARS}](?<!\S.)(?!\S)"


@dataclass(frozen=True)
class LineRules:
    """Thresholds for the three line rules and the document-level filter."""

    max_decoration_share: float = 0.1
    min_menu_separators: int = 2
    max_menu_entry_chars: int = 30
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_chars: int = 160
    max_lost_share: float = 0.4
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add `cleaned_text`, quality metrics and a `kept` flag to each document.

    A line is removed by the first rule that it fails, and counted in that rule's column:

    - `n_navigation_lines`: short entries between separators such as `|` or `»`;
    - `n_boilerplate_lines`: a short line containing a boilerplate phrase;
    - `n_punctuation_lines`: no sentence-ending punctuation, or too many runs such as `***` or `!!`.

    `lost_share` is the fraction of characters removed. `n_words`, `word_chars`, `n_symbols`,
    `n_dup_lines` and `n_repeat_words` are computed on the original text, and `base_failed` is true
    if that text is too short or too repetitive. A document is kept unless `base_failed` is true or
    `lost_share` exceeds `max_lost_share`.

    Null text is treated as empty: all metrics are 0 and it is not kept. Blank lines are preserved.
    Rows are evaluated independently, regardless of length, so duplicates get the same result.
    """
    metrics_df = with_struct_fields(
        docs,
        bind_once(text_or_empty(), lambda text: _compute_text_metrics(text, rules)),
    )
    lines = transform(
        split(text_or_empty(), "\n"),
        lambda line: struct(
            line.alias("line"), _first_failed_rule(line, rules).alias("fault")
        ),
    )
    cleaned_df = with_struct_fields(metrics_df, bind_once(lines, _remove_failed_lines))
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | is_repetitive
    is_kept = ~base_failed & (col("lost_share") <= rules.max_lost_share)
    return cleaned_df.withColumns({"base_failed": base_failed, "kept": is_kept})


def _first_failed_rule(line: Column, rules: LineRules) -> Column:
    n_chars = length(line)
    # Cheap substring checks short-circuit the much more expensive regexes for most lines.
    has_separator = reduce(or_, map(line.contains, _MENU_SEPARATOR_CHARS))
    has_sentence_end = line.endswith(".") | line.rlike(_SENTENCE_END_PATTERN)
    is_menu = bind_once(
        when(has_separator, regexp_count(line, lit(_MENU_SEPARATOR_PATTERN))).otherwise(
            0
        ),
        lambda n_separators: (n_separators >= rules.min_menu_separators)
        & (n_chars <= (n_separators + 1) * rules.max_menu_entry_chars),
    )
    phrase_pattern = "|".join(map(re.escape, rules.boilerplate_phrases)) or "(?!)"
    is_boilerplate = (n_chars <= rules.max_boilerplate_chars) & line.rlike(
        f"(?iu){phrase_pattern}"
    )
    n_plain_chars = length(regexp_replace(line, _SYMBOL_RUN_PATTERN, ""))
    min_plain_chars = n_chars * (1 - rules.max_decoration_share)
    is_symbol_heavy = line.rlike(_SYMBOL_RUN_PATTERN) & (
        n_plain_chars < min_plain_chars
    )
    return (
        when(~line.rlike(WORD_PATTERN), None)
        .when(is_menu, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~has_sentence_end | is_symbol_heavy, "punctuation")
    )


def _remove_failed_lines(lines: Column) -> Column:
    def count_failures(rule: str) -> Column:
        failures = F.filter(lines, lambda line: line["fault"] == rule)
        return size(failures).cast("bigint").alias(f"n_{rule}_lines")

    def count_chars(line_structs: Column) -> Column:
        return length(array_join(line_structs["line"], ""))

    valid_lines = F.filter(lines, lambda line: line["fault"].isNull())
    failed_lines = F.filter(lines, lambda line: line["fault"].isNotNull())
    return struct(
        array_join(valid_lines["line"], "\n").alias("cleaned_text"),
        *map(count_failures, ("navigation", "boilerplate", "punctuation")),
        coalesce(
            try_divide(count_chars(failed_lines), count_chars(lines)), lit(0.0)
        ).alias("lost_share"),
    )


def _compute_text_metrics(text: Column, rules: LineRules) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(tokens: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": bind_once(non_blank_lines, _count_duplicates),
            "n_repeat_words": _count_repeated_ngram_words(tokens, rules.repeat_window),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return bind_once(words(text), build_metrics)


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_repeated_ngram_words(tokens: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Hashes act as a cheap prefilter, so only candidate n-grams are built as strings and compared.
    """

    def build_ngram(start: Column) -> Column:
        phrase = concat_ws(" ", *(get(tokens, start + i) for i in range(ngram_size)))
        return struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(ngram_size))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        repeated = _filter_duplicates_by_key(
            transform(_find_candidate_positions(hashes), build_ngram),
            itemgetter("phrase"),
        )
        starts = sort_array(repeated["start"])
        return when(
            _count_duplicates(hashes) > 0, bind_once(starts, count_covered_words)
        ).otherwise(0)

    return bind_once(windows(tokens, ngram_size, xxhash64), count_from_hashes)


def _find_candidate_positions(hashes: Column) -> Column:
    """Return the indices of hashes whose low 32 bits occur more than once."""
    # Pack the low 32 bits and the index into one long, which sorts much faster than a struct.
    packed = transform(hashes, lambda value, i: shiftleft(value, 32).bitwiseOR(i))
    duplicates = _filter_duplicates_by_key(packed, lambda entry: shiftright(entry, 32))
    return transform(duplicates, lambda entry: entry.bitwiseAND(2**32 - 1).cast("int"))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose `key` is not unique. Items must sort by that key first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            matches_prev, matches_next = (
                key(get(sorted_items, i + offset)) == key(item) for offset in (-1, 1)
            )
            return matches_prev | matches_next

        return F.filter(sorted_items, is_duplicate)

    return bind_once(sort_array(items), keep_adjacent_duplicates)
