"""Corpus table definitions, with holdout and sampling helpers for training classifiers."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from adgauge.sources.catalog import InputTable
from adgauge.storage.workspace import materialize

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)

# Binary (0 or 1) labels for a subset of the documents.
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of `num_folds` hash-based folds."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == 0


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_docs_per_label: int, max_chars: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for a deterministic sample of untruncated documents.

    Rows of `labels` without a `doc_id` or a `label` of 0 or 1 are ignored, and conflicting labels
    for a document resolve to the maximum. The sample has at most `max_docs_per_label` documents per
    label and `max_chars` characters in total. Only the sampled ids and labels are broadcast, so the
    corpus is scanned but not shuffled.
    """
    labels_df = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    labels_df = labels_df.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sample_key = xxhash64("doc_id")
    negatives_df, positives_df = (
        labels_df.filter(col("label") == label)
        .orderBy(sample_key)
        .limit(max_docs_per_label)
        for label in (0, 1)
    )
    texts_df = docs.select("doc_id", "text").filter(F.length("text") <= max_chars)
    sample_df = texts_df.join(broadcast(negatives_df.union(positives_df)), "doc_id")
    sample_df = materialize(
        sample_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )

    doc_lengths = sorted(sample_df.select(sample_key, F.length("text")).collect())
    running_totals = accumulate(length for _, length in doc_lengths)
    cutoff_key = next(
        (
            key
            for (key, _), total in zip(doc_lengths, running_totals)
            if total > max_chars
        ),
        None,
    )
    return (
        sample_df if cutoff_key is None else sample_df.filter(sample_key < cutoff_key)
    )
