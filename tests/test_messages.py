"""Test payload parsing and Kafka record decoding. Payloads are synthetic, some deliberately malformed."""

import math

import pytest

from adgauge.operators.messages import (
    MalformedMessageError,
    parse_messages,
    select_malformed_messages,
    require_well_formed,
    to_events,
)
from adgauge.sources.catalog import AD_MESSAGES
from adgauge.sources.topic import decode_kafka_records, kafka_options
from tests.builders import (
    KAFKA_SCHEMA,
    at,
    make_df,
    make_message,
    make_messages_df,
    collect_sorted_rows,
)

WELL_FORMED_PAYLOADS = {
    "1000,ad1,sports,u1,0.5": (1000, "ad1", "sports", "u1", 0.5),
    "1001,ad1,sports,u2": (1001, "ad1", "sports", "u2", -1.0),
    "1002,ad1,sports,u3,,,": (1002, "ad1", "sports", "u3", -1.0),
    "1003,ad1,sports,u4,-1": (1003, "ad1", "sports", "u4", -1.0),
    "1.582E12,ad2,news,u1,0.25": (1582000000000, "ad2", "news", "u1", 0.25),
    " 1004.9 , ad2,news,u1,\x01 0.75\r": (1004, " ad2", "news", "u1", 0.75),
    "-1.9d,ad2,news,u1,.5f,extra": (-1, "ad2", "news", "u1", 0.5),
    "1006,,,,+Infinity": (1006, "", "", "", math.inf),
    "9007199254740993,a,c,u,1e99": (9007199254740992, "a", "c", "u", math.inf),
    # Parsing this watched fraction as a double and then casting to float would round twice and yield 1.
    "1,a,c,u,1.00000005960464477540": (1, "a", "c", "u", 1 + 2**-23),
}
MALFORMED_PAYLOADS = {
    None: (0, "too_few_fields"),
    ",,,": (0, "too_few_fields"),
    " ": (1, "too_few_fields"),
    "1010,ad2,news,": (3, "too_few_fields"),
    "abc,ad2,news,u1,high": (5, "bad_timestamp"),
    ",ad2,news,u1": (4, "bad_timestamp"),
    "NaN,ad2,news,u1": (4, "bad_timestamp"),
    "-9223372036854775808,ad2,news,u1": (4, "bad_timestamp"),
    "1011,ad2,news,u1,high": (5, "bad_watched"),
    "1012,ad2,news,u1,,x": (6, "bad_watched"),
    '1013,"a,b",news,u1': (5, "bad_watched"),
}


def messages_from_payloads(spark, payloads):
    return make_messages_df(
        spark, [make_message(seq, payload) for seq, payload in enumerate(payloads)]
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_every_message_is_parsed_or_rejected(spark, set_conf, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    messages_df = messages_from_payloads(
        spark, [*WELL_FORMED_PAYLOADS, *MALFORMED_PAYLOADS]
    )
    events = collect_sorted_rows(
        to_events(messages_df),
        "seq",
        "event_ms",
        "ad_id",
        "category",
        "attr",
        "watched",
    )
    rejects = collect_sorted_rows(
        select_malformed_messages(parse_messages(messages_df)),
        "payload",
        "field_count",
        "reject_reason",
    )
    assert [row[1:] for row in events] == list(WELL_FORMED_PAYLOADS.values())
    assert {row[0]: row[1:] for row in rejects} == MALFORMED_PAYLOADS


def test_strict_mode_error_identifies_malformed_message(spark):
    require_well_formed(
        parse_messages(messages_from_payloads(spark, WELL_FORMED_PAYLOADS))
    )
    with pytest.raises(
        MalformedMessageError, match="too_few_fields in shard 0 at offset 1"
    ):
        require_well_formed(
            parse_messages(messages_from_payloads(spark, ["1,a,c,u", "1,a"]))
        )


def test_kafka_records_decode_to_messages_in_shard_and_offset_order(spark):
    records = [
        (None, None, "ads", 1, 5, at(30), 0),
        (b"A", "1,A,café,v".encode(), "ads", 1, 4, at(20), 0),
        (None, b"", "ads", 0, 4, at(10), 0),
    ]
    messages_df = decode_kafka_records(make_df(spark, records, KAFKA_SCHEMA))
    assert messages_df.dtypes == make_df(spark, [], AD_MESSAGES.schema).dtypes
    assert [row[1:5] for row in collect_sorted_rows(messages_df)] == [
        (0, 4, None, ""),
        (1, 4, "A", "1,A,café,v"),
        (1, 5, None, None),
    ]
    assert messages_df.select("seq").distinct().count() == 3


def test_kafka_options_start_from_earliest_offset():
    assert kafka_options("broker.example:9092", "ads", max_batch_messages=10) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "ads",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "10",
        "maxRecordsPerPartition": "250000",
    }
