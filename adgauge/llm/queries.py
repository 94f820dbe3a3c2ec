"""Predefined queries that apply an operator to the full `documents` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_size, crc32, size, xxhash64

from adgauge.llm.kneser_ney import add_perplexity, flag_low_perplexity, train_kneser_ney
from adgauge.llm.line_rules import clean_lines
from adgauge.llm.lm_scoring import (
    add_model_scores,
    add_subword_ids,
    add_unigram_scores,
    train_language_model,
)
from adgauge.llm.minhash import MinHashConfig
from adgauge.llm.near_duplicates import near_duplicate_groups
from adgauge.llm.packing import split_into_pieces, pack_pieces
from adgauge.llm.piece_sampling import sample_pieces
from adgauge.llm.secret_scan import scan_secrets, train_secret_forest
from adgauge.llm.starter_findings import generate_synthetic_findings
from adgauge.llm.subwords import ByteBpeTokenizer
from adgauge.llm.tables import DOCUMENTS, LABELS, is_held_out, sample_labelled_documents
from adgauge.llm.toxicity import add_toxicity, train_toxicity
from adgauge.storage.workspace import materialize

# Limits on the labelled sample used to train the quality model. All documents are still scored.
MAX_TRUSTED_DOCUMENTS = 5000
MAX_TRUSTED_CHARS = 16_000_000


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (80% word bigram similarity) and `kept` flag."""
    return near_duplicate_groups(
        DOCUMENTS.read(spark, data_dir), MinHashConfig(shingle_words=2)
    )


def document_sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and check that it round-trips."""
    sampled = sample_pieces(DOCUMENTS.read(spark, data_dir), verify=True)
    n_pieces = array_size("piece_ids").cast("bigint").alias("n_pieces")
    return sampled.select("doc_id", n_pieces, "piece_ids", "lossless")


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute perplexity under a model trained on high-quality documents and flag low values."""
    docs = DOCUMENTS.read(spark, data_dir)
    high_quality_labels = (
        LABELS.read(spark, data_dir)
        .filter("quality = 1")
        .selectExpr("doc_id", "1 AS label")
    )
    model = train_kneser_ney(
        sample_labelled_documents(
            docs, high_quality_labels, MAX_TRUSTED_DOCUMENTS, MAX_TRUSTED_CHARS
        )
    )
    return flag_low_perplexity(
        add_perplexity(docs.select("doc_id", "lang", "text"), model)
    )


def document_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log10 probabilities under the unigram and attention models, with 10% `held_out`."""
    # Unlike `doc_id` alone, this join key also matches rows with null or duplicate ids.
    join_key = array("doc_id", xxhash64("text")).alias("key")
    held_out = is_held_out(10).alias("held_out")
    docs = DOCUMENTS.read(spark, data_dir).select("doc_id", join_key, held_out, "text")
    baseline = add_unigram_scores(docs, docs.filter("NOT held_out"))

    tokenizer = ByteBpeTokenizer()
    encoded = materialize(add_subword_ids(docs, tokenizer).drop("text"))
    model = train_language_model(
        encoded.filter("NOT held_out"), tokenizer.vocabulary_size
    )
    scores = add_model_scores(encoded, model).select("key", "score", "n_subwords")
    joined = baseline.join(scores.dropDuplicates(["key"]), "key")
    count_cols = ("n_tokens", "n_known", "train_tokens")
    return joined.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "n_subwords"
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts per rule and `kept` flag."""
    docs = DOCUMENTS.read(spark, data_dir)
    return clean_lines(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_share",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% `held_out` labels."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = is_held_out(5)
    labels = (
        LABELS.read(spark, data_dir)
        .filter(~held_out)
        .withColumnRenamed("toxic", "label")
    )
    scored = add_toxicity(docs, train_toxicity(docs, labels)).withColumn(
        "held_out", held_out
    )
    return scored.select(
        "doc_id", "held_out", "score", "predicted", "n_toxic_sentences"
    )


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign document pieces to 2,048-token sequences, replacing token ids with their checksum."""
    pieces = split_into_pieces(DOCUMENTS.read(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations of credentials in each document and its redacted text."""
    forest = train_secret_forest(generate_synthetic_findings(spark))
    scanned = scan_secrets(DOCUMENTS.read(spark, data_dir), forest)
    n_secrets = size("findings").cast("bigint").alias("n_secrets")
    return scanned.select(
        "doc_id", "n_candidates", n_secrets, "findings", "redacted_text"
    )
