"""Quality filtering by perplexity under an n-gram model of trusted text, thresholded per language.

The model is interpolated Kneser-Ney with three discounts per order (Chen and Goodman, 1998). It is
trained with aggregations and joins and is never collected to the driver. For scoring, the
interpolation is rearranged into one weight per n-gram: its log gain over backing off, plus its own
log back-off factor as the next token's context. A text's log probability is then the sum of the
weights of its n-grams found in the model, plus a per-token and a per-text constant.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    expr,
    least,
    lit,
    log10,
    when,
)

from adgauge.llm.expressions import make_temp_column_name
from adgauge.llm.ngram_join import (
    extract_ngram_occurrences,
    get_start_context_keys,
    sum_ngram_weights,
)
from adgauge.operators.skew import salted_join
from adgauge.storage.workspace import (
    materialize,
    release_intermediates_except,
    releasing_intermediates,
)

# Discounts for n-gram counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Histogram buckets per power of ten of perplexity. Quantiles are exact at this resolution.
_GRID_STEPS = 1000


@dataclass(frozen=True)
class KneserNeyModel:
    """A materialized table of n-gram `weights`, plus the per-token and per-text log10 constants."""

    order: int
    weights: DataFrame
    per_token: float
    per_text: float


def train_kneser_ney(trusted_docs: DataFrame, order: int = 3) -> KneserNeyModel:
    """Train the model on the `text` column of `trusted_docs`, treating null as empty.

    Out-of-vocabulary words map to one unknown token. With no training text, every perplexity is 1.
    """
    weights = _compute_ngram_weights(trusted_docs, order)
    empty_context_key, *start_keys = (
        get_start_context_keys(order).view(np.int64).tolist()
    )
    vocabulary_size, unigram_back_off, per_text = weights.select(
        count_if("is_unigram"),
        F.sum(when(col("key") == empty_context_key, col("weight"))),
        F.sum(when(col("key").isin(start_keys), col("weight"))),
    ).first()
    per_token = (unigram_back_off or 0.0) - math.log10(vocabulary_size + 1)
    return KneserNeyModel(order, weights, per_token, per_text or 0.0)


def add_perplexity(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Replace `text` with its `n_tokens`, `log_probability` (base 10) and `perplexity`.

    `n_found` is the number of its n-grams found in the model. A null or empty text consists of only
    the end token. No rows are dropped, and scores depend only on the full text, so duplicates get
    the same score.
    """
    summed_df = sum_ngram_weights(
        docs, model.weights, model.order, "n_found", "log_probability"
    )
    log_prob = (
        col("log_probability") + col("n_tokens") * model.per_token + model.per_text
    )
    perplexity = F.pow(10, -log_prob / col("n_tokens"))
    return summed_df.withColumns(
        {"log_probability": log_prob, "perplexity": perplexity}
    )


def flag_low_perplexity(
    scored_df: DataFrame, keep_share: float = 0.9, language_column: str = "lang"
) -> DataFrame:
    """Add `max_perplexity`, the per-language `keep_share` quantile, and flag rows up to it `kept`.

    The quantile is computed over all rows and rounded up by at most 0.23 percent, which bounds the
    size of each language's histogram. All ties are kept. A null language forms its own group, and
    rows with a null perplexity are not kept.
    """
    bucket = ceil(F.round(log10("perplexity") * _GRID_STEPS, 6))
    group_key = f"{make_temp_column_name(scored_df)}_group"
    threshold_col = f"{make_temp_column_name(scored_df)}_limit"
    # Wrap the language in an array to make the join key null-safe.
    keyed_df = materialize(scored_df).withColumn(group_key, array(language_column))
    histogram = (
        keyed_df.filter(bucket.isNotNull())
        .groupBy(group_key, bucket.alias("step"))
        .count()
    )
    lang_window = Window.partitionBy(group_key)
    cdf = F.sum("count").over(lang_window.orderBy("step")) / F.sum("count").over(
        lang_window
    )
    upper_buckets = histogram.withColumn("share", cdf).filter(
        col("share") >= keep_share
    )
    # Materialize the thresholds so Spark knows their size and can broadcast them if small.
    thresholds = materialize(
        upper_buckets.groupBy(group_key).agg(F.min("step").alias(threshold_col))
    )
    output_columns = {
        "max_perplexity": F.pow(10, col(threshold_col) / _GRID_STEPS),
        "kept": coalesce(bucket <= col(threshold_col), lit(False)),
    }
    joined_df = salted_join(keyed_df, thresholds, [group_key], "left")
    return joined_df.withColumns(output_columns).drop(group_key, threshold_col)


@releasing_intermediates
def _compute_ngram_weights(trusted_docs: DataFrame, order: int) -> DataFrame:
    counts = _compute_adjusted_counts(trusted_docs, order)
    uniform_prob = lit(1 / (counts[0].count() + 1))
    terms, prev_order_df = [], None
    for n in range(1, order + 1):
        contexts, ngrams = _apply_discounts(counts.pop(0))
        terms.append(contexts.selectExpr("context", "log10(back_off)", "0", "false"))
        release_intermediates_except(ngrams, *counts, *terms)
        if prev_order_df is None:
            ngrams = ngrams.withColumn("shorter_p", uniform_prob)
        else:
            suffixes = prev_order_df.selectExpr("key AS suffix", "p AS shorter_p")
            ngrams = salted_join(ngrams, suffixes, ["suffix"])
        interpolation_exprs = (
            "own_p + back_off * shorter_p AS p",
            "p / (back_off * shorter_p) AS gain",
        )
        prev_order_df = materialize(
            ngrams.selectExpr("key", "frequency", *interpolation_exprs)
        )
        terms.append(
            prev_order_df.selectExpr("key", "log10(gain)", "frequency", f"{n} = 1")
        )
        release_intermediates_except(*counts, *terms)
    agg_exprs = (
        "sum(term) AS weight",
        "sum(frequency) AS frequency",
        "any(is_unigram) AS is_unigram",
    )
    all_terms = reduce(DataFrame.union, terms).toDF(
        "key", "term", "frequency", "is_unigram"
    )
    return materialize(all_terms.groupBy("key").agg(*map(expr, agg_exprs)))


def _apply_discounts(ngrams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each context's `back_off` weight and each n-gram's discounted probability `own_p`."""
    discount = _estimate_discount(ngrams)
    total = F.sum("count")
    agg_exprs = (total.alias("total"), (F.sum(discount) / total).alias("back_off"))
    contexts = materialize(ngrams.groupBy("context").agg(*agg_exprs))
    discounted_prob = ((col("count") - discount) / col("total")).alias("own_p")
    joined_df = salted_join(ngrams, contexts, ["context"])
    return contexts, materialize(
        joined_df.select("key", "suffix", "frequency", discounted_prob, "back_off")
    )


def _compute_adjusted_counts(trusted_docs: DataFrame, order: int) -> list[DataFrame]:
    """Return one n-gram table per order, lowest order first.

    `count` is the number of occurrences for the highest order, and the continuation count (number
    of distinct predecessors) for lower orders.
    """
    tables = []
    ngrams = extract_ngram_occurrences(trusted_docs, order).withColumn(
        "frequency", lit(1)
    )
    for n in range(order, 0, -1):
        group_cols = [
            f"{prefix}_{length}"
            for length in range(1, n + 1)
            for prefix in ("key", "context")
        ]
        agg_exprs = (count("*").alias("count"), F.sum("frequency").alias("frequency"))
        ngrams = materialize(ngrams.groupBy(group_cols).agg(*agg_exprs))
        suffix_col = f"key_{n - 1}" if n > 1 else "context_1"
        key_exprs = (
            f"key_{n} AS key",
            f"context_{n} AS context",
            f"{suffix_col} AS suffix",
        )
        tables.insert(0, ngrams.selectExpr(*key_exprs, "count", "frequency"))
    return tables


def _estimate_discount(ngrams: DataFrame) -> Column:
    count_of_counts = dict(
        ngrams.filter("count <= 4").groupBy("count").agg(count("*")).collect()
    )
    discounts = FALLBACK_DISCOUNTS
    if len(count_of_counts) == 4:
        ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        estimates = [
            k - (k + 1) * ratio * count_of_counts[k + 1] / count_of_counts[k]
            for k in (1, 2, 3)
        ]
        discounts = estimates if min(estimates) > 0 else discounts
    return element_at(lit(list(discounts)), least("count", lit(3)).cast("int"))
