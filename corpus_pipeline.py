"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last return documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from adgauge.llm.line_rules import clean_lines
from adgauge.llm.near_duplicates import drop_near_duplicates
from adgauge.llm.packing import split_into_pieces, pack_pieces
from adgauge.llm.secret_scan import scan_secrets, train_secret_forest
from adgauge.llm.starter_findings import generate_synthetic_findings
from adgauge.llm.tables import DOCUMENTS, LABELS
from adgauge.llm.toxicity import add_toxicity, train_toxicity
from adgauge.storage.workspace import (
    materialize,
    release_intermediates_except,
    releasing_intermediates,
)

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop rejected documents, including all those without text."""
    return _replace_text(clean_lines(docs).filter("kept"), "cleaned_text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`. Null texts are kept."""
    labels = LABELS.read(spark, sf_dir).withColumnRenamed("toxic", "label")
    model = train_toxicity(DOCUMENTS.read(spark, sf_dir), labels)
    return add_toxicity(docs, model).filter("predicted = 0").select(DOCUMENT_COLUMNS)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles. Null texts are kept."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No documents are dropped and null texts stay null."""
    model = train_secret_forest(generate_synthetic_findings(spark))
    return _replace_text(scan_secrets(docs, model), "redacted_text")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with token IDs and positions. A null text yields only the end token."""
    return pack_pieces(split_into_pieces(docs)).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


@releasing_intermediates
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `sf_dir`, materializing each result in the shared work directory."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release_intermediates_except(docs)
    return docs


def _replace_text(docs: DataFrame, source_col: str) -> DataFrame:
    replacements = {
        "text": col(source_col),
        "n_chars": length(source_col).cast("bigint"),
    }
    return docs.withColumns(replacements).select(DOCUMENT_COLUMNS)
