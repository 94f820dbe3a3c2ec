"""Parse raw messages into typed events, and serialize events back to payloads.

The payload format is `timestamp,ad_id,category,attr[,watched]`. There is no quoting, trailing empty
fields are dropped, and fields after the fifth are ignored. A payload with four fields is a click.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    rtrim,
    split,
    struct,
    when,
)

from adgauge.functions.scoring import CLICK_SENTINEL

REJECT_SCHEMA = (
    "seq bigint, shard_no bigint, msg_offset bigint, payload string, field_count int,"
    " reject_reason string, arrived_at timestamp"
)
_REQUIRED_FIELD_COUNT = 4
_TIMESTAMP_LIMIT = float(2**63)
# Timestamps are parsed as doubles, which represent every integer exactly only up to this limit.
_EXACT_TIMESTAMP_LIMIT = 2**53


class MalformedMessageError(ValueError):
    """Raised when a job in strict mode encounters a malformed message."""


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the event columns, `field_count` and `reject_reason` to a batch or streaming DataFrame.

    `reject_reason` is null for a well-formed message, and otherwise the first match among
    `too_few_fields`, `bad_timestamp` and `bad_watched`. Numbers may be padded and may have an
    exponent or a type suffix; the timestamp is truncated toward zero. Strings are left unchanged.
    """
    trimmed_payload = nullif(rtrim("payload", lit(",")), lit(""))
    split_df = messages.withColumn("_fields", split(trimmed_payload, ","))
    field_count = coalesce(array_size("_fields"), lit(0))
    watched = when(
        field_count > _REQUIRED_FIELD_COUNT, get("_fields", 4).try_cast("float")
    )
    event = struct(
        field_count.alias("field_count"),
        get("_fields", 0).try_cast("double").alias("event_ms"),
        get("_fields", 1).alias("ad_id"),
        get("_fields", 2).alias("category"),
        get("_fields", 3).alias("attr"),
        watched.otherwise(lit(CLICK_SENTINEL).cast("float")).alias("watched"),
    )
    # The generator blocks predicate pushdown. With a plain projection, each pushed-down predicate
    # would split the payload again, which makes parsing about three times slower.
    typed_df = split_df.select(*messages.columns, inline(array(event)))

    has_timestamp = coalesce(F.abs("event_ms") < _TIMESTAMP_LIMIT, lit(False))
    reject_reason = (
        when(col("field_count") < _REQUIRED_FIELD_COUNT, "too_few_fields")
        .when(~has_timestamp, "bad_timestamp")
        .when(isnull("watched"), "bad_watched")
    )
    return typed_df.withColumns(
        {"event_ms": col("event_ms").try_cast("bigint"), "reject_reason": reject_reason}
    )


def drop_valid_payloads(parsed_df: DataFrame) -> DataFrame:
    """Drop `msg_key` and null out the payload of valid messages to reduce storage."""
    payload = when(isnotnull("reject_reason"), col("payload"))
    return parsed_df.drop("msg_key").withColumn("payload", payload)


def select_valid_events(parsed_df: DataFrame) -> DataFrame:
    """Return the valid events from parsed messages."""
    events = parsed_df.filter("reject_reason IS NULL")
    return events.drop("msg_key", "payload", "field_count", "reject_reason")


def select_malformed_messages(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed messages with their shard, offset and reject reason."""
    return parsed_df.filter("reject_reason IS NOT NULL").select(
        "seq",
        "shard_no",
        "msg_offset",
        "payload",
        "field_count",
        "reject_reason",
        "arrived_at",
    )


def to_events(messages: DataFrame) -> DataFrame:
    """Parse messages and return the well-formed ones as typed events."""
    return select_valid_events(parse_messages(messages))


def serialize_event_payload() -> Column:
    """Serialize an event to a payload that round-trips if `serialization_error_reason` is null.

    A null viewer (`attr`) is written as an empty string. Clicks also include the fifth field,
    because a trailing empty viewer would be dropped during parsing.
    """
    attr = coalesce("attr", lit(""))
    watched = coalesce("watched", lit(CLICK_SENTINEL).cast("float"))
    return concat_ws(",", "event_ms", "ad_id", "category", attr, watched)


def serialization_error_reason() -> Column:
    """Return the reason an event cannot be serialized, or null if it can.

    The reason is the first match among `missing_field`, `comma_in_field` and `inexact_timestamp`.
    """
    has_missing_field = isnull("event_ms") | isnull("ad_id") | isnull("category")
    is_exact = col("event_ms").between(-_EXACT_TIMESTAMP_LIMIT, _EXACT_TIMESTAMP_LIMIT)
    return (
        when(has_missing_field, "missing_field")
        .when(
            concat_ws("", "ad_id", "category", "attr").contains(","), "comma_in_field"
        )
        .when(~is_exact, "inexact_timestamp")
    )


def require_well_formed(parsed_df: DataFrame) -> None:
    """Raise if any parsed message is malformed (strict mode). Call this before any write."""
    reject = select_malformed_messages(parsed_df).first()
    if reject is not None:
        raise MalformedMessageError(
            f"{reject.reject_reason} in shard {reject.shard_no} at offset {reject.msg_offset}"
        )
