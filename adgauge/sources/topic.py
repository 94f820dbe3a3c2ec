"""Streaming sources for the topic, as binary Kafka records or messages in the `AD_MESSAGES` schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    raise_error,
)

from adgauge.operators import ordered
from adgauge.sources.catalog import AD_MESSAGES

# The record fields that the jobs require, named as in Spark's Kafka source.
KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, partition bigint, offset bigint, timestamp timestamp"
)

MAX_SHARDS = 2**16
# A high-volume shard is split across enough tasks to keep each one within this limit.
MESSAGES_PER_TASK = 250_000

# Cap the micro-batch size so that progress through a backlog is checkpointed well within a minute.
MAX_BATCH_MESSAGES = 4_000_000
MAX_BATCH_BYTES = 96 * 2**20

_SEQ_RANGE_PER_BATCH = 2**32
_PROVISIONAL_SEQ_FLAG = "provisional"


def read_kafka_records(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Stream a topic's records using options from `kafka_options`. Requires Spark's Kafka connector."""
    return spark.readStream.format("kafka").options(**options).load()


def kafka_options(
    brokers: str,
    topic: str,
    group_id: str | None = None,
    max_batch_messages: int = MAX_BATCH_MESSAGES,
) -> dict[str, str]:
    """Build options to read a topic from the earliest offset, or to resume from a checkpoint."""
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "kafka.group.id": group_id,
        "maxOffsetsPerTrigger": max_batch_messages,
        "maxRecordsPerPartition": MESSAGES_PER_TASK,
    }
    return {name: str(value) for name, value in options.items() if value is not None}


def cast_records_to_text(records: DataFrame) -> DataFrame:
    """Convert records to the message columns except `seq`, plus an `invalid_utf8` flag for the payload.

    Each invalid UTF-8 sequence in a key or payload is replaced with U+FFFD. Everything else is
    preserved, including nulls, whitespace and byte order marks. A null offset raises an error,
    because files with a mismatched schema would otherwise be read as all-null records.
    """
    missing_offset_error = raise_error(
        f"a record has no offset; the columns must be {KAFKA_RECORD_SCHEMA}"
    )
    key = col("key").cast("string")
    payload = col("value").cast("string")
    return records.select(
        col("partition").cast("bigint").alias("shard_no"),
        coalesce("offset", missing_offset_error).alias("msg_offset"),
        make_valid_utf8(key).alias("msg_key"),
        make_valid_utf8(payload).alias("payload"),
        col("timestamp").alias("arrived_at"),
        coalesce(~is_valid_utf8(payload), lit(False)).alias("invalid_utf8"),
    )


def decode_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, decoding the key and value with `cast_records_to_text`.

    Kafka offsets only order messages within a shard, so `seq` comes from `assign_seq_by_arrival`.
    A streaming DataFrame cannot be numbered globally: it gets a unique provisional `seq`, flagged
    in the column metadata, and the jobs assign the final values per micro-batch.
    """
    provisional_seq = col("msg_offset") * MAX_SHARDS + col("shard_no")
    seq = provisional_seq.alias("seq", metadata={_PROVISIONAL_SEQ_FLAG: True})
    messages = cast_records_to_text(records).select(seq, "*").drop("invalid_utf8")
    return messages if messages.isStreaming else assign_seq_by_arrival(messages)


def has_provisional_seq(messages: DataFrame) -> bool:
    """Return whether `seq` is still provisional and therefore does not reflect arrival order."""
    return _PROVISIONAL_SEQ_FLAG in messages.schema["seq"].metadata


def assign_seq_by_arrival(messages: DataFrame, batch_id: int = 0) -> DataFrame:
    """Assign an increasing `seq`, ordered by micro-batch, then by arrival time, shard and offset."""
    order_by = ["arrived_at", "shard_no", "msg_offset"]
    without_seq = messages.drop("seq")
    with_seq = ordered.with_window_measures(
        without_seq, [], order_by, {"seq": ordered.row_number()}
    )
    seq = col("seq") + batch_id * _SEQ_RANGE_PER_BATCH
    return with_seq.select(seq.alias("seq"), *without_seq.columns)


def read_file_topic(
    spark: SparkSession,
    path: str,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
    schema: str = AD_MESSAGES.schema,
) -> DataFrame:
    """Stream a Parquet directory of messages or `KAFKA_RECORD_SCHEMA` records, oldest file first.

    Each micro-batch reads as many files as fit in `max_batch_bytes`, and always at least one.
    """
    reader = spark.readStream.schema(schema)
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)
