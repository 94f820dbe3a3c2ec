"""Test capturing binary Kafka records. All records, including the corrupt ones, are synthetic."""

import dataclasses
import itertools

import pytest
from pyspark.errors import StreamingQueryException

from adgauge.cli import main
from adgauge.sources.topic import (
    KAFKA_RECORD_SCHEMA,
    decode_kafka_records,
    read_file_topic,
    cast_records_to_text,
)
from adgauge.streaming.capture import CaptureJob
from adgauge.streaming.playback import replay_messages
from tests.builders import (
    KAFKA_SCHEMA,
    at,
    example_messages,
    make_df,
    collect_sorted_rows,
)
from tests.failures import retry_with_injected_failures
from tests.streams import new_job, publish


def record(offset, value=b"1,A,news,v", *, key=None, shard=0, arrival_ms=0):
    return (key, value, shard, offset, at(arrival_ms))


def test_valid_utf8_is_preserved(spark):
    texts = [
        None,
        "",
        " a\t\r\n",
        "\ufeffa",
        "\u00e9",
        "e\u0301",
        "\ufffd",
        "\0",
        "\U0001f3ac",
    ]
    encoded = [None if text is None else text.encode() for text in texts]
    records = [record(offset, value, key=value) for offset, value in enumerate(encoded)]
    decoded_df = cast_records_to_text(make_df(spark, records, KAFKA_RECORD_SCHEMA))
    assert collect_sorted_rows(
        decoded_df, "msg_offset", "msg_key", "payload", "invalid_utf8"
    ) == [(offset, text, text, False) for offset, text in enumerate(texts)]


def test_invalid_utf8_replacement_matches_python(spark):
    boundary_bytes = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf4\xf5\xff"
    values = [
        bytes(value)
        for size in (1, 2, 3, 4)
        for value in itertools.product(*[boundary_bytes] * size)
    ]
    records_df = make_df(
        spark, itertools.starmap(record, enumerate(values)), KAFKA_RECORD_SCHEMA
    )
    decoded = cast_records_to_text(records_df).sort("msg_offset").toArrow().to_pydict()
    texts = [value.decode(errors="replace") for value in values]
    assert decoded["payload"] == texts
    assert decoded["invalid_utf8"] == [
        text.encode() != value for text, value in zip(texts, values)
    ]


def test_invalid_utf8_key_is_sanitized_without_flagging_payload(spark):
    decoded_df = cast_records_to_text(
        make_df(spark, [record(0, key=b"A\xff")], KAFKA_RECORD_SCHEMA)
    )
    hex_key_df = decoded_df.selectExpr("hex(msg_key) AS key", "invalid_utf8")
    assert collect_sorted_rows(hex_key_df) == [("41EFBFBD", False)]


def test_capture_rejects_files_without_kafka_record_schema(spark, tmp_path):
    job = new_job(CaptureJob, spark, tmp_path)
    wrong_schema_df = read_file_topic(
        spark, publish(job, example_messages()), schema=KAFKA_RECORD_SCHEMA
    )
    with pytest.raises(StreamingQueryException, match="a record has no offset"):
        job.run(wrong_schema_df)
    assert job.result().isEmpty()


def test_decode_kafka_records_normalizes_invalid_utf8_to_equal_payloads(spark):
    records_df = make_df(
        spark, [record(0, b"A\xff"), record(1, b"A\xfe")], KAFKA_RECORD_SCHEMA
    )
    assert collect_sorted_rows(
        decode_kafka_records(records_df).select("payload").distinct()
    ) == [("A\ufffd",)]


@pytest.mark.usefixtures("tiny_slices")
def test_capture_assigns_total_order_when_timestamp_ties_span_batches(spark, tmp_path):
    sort_keys = sorted((n % 2, n % 3, 2**62 + n) for n in range(60))
    records = [
        record(offset, shard=shard, arrival_ms=ms)
        for ms, shard, offset in reversed(sort_keys)
    ]
    job = new_job(CaptureJob, spark, tmp_path)
    assert (
        len(
            replay_messages(
                job, make_df(spark, records, KAFKA_RECORD_SCHEMA), max_batch_messages=20
            )
        )
        == 3
    )
    captured = collect_sorted_rows(job.result(), "seq", "shard_no", "msg_offset")
    assert [row[1:] for row in captured] == [sort_key[1:] for sort_key in sort_keys]
    assert len({row[0] for row in captured}) == len(sort_keys)


def test_capture_is_exactly_once_across_restarts_and_keeps_redeliveries(
    spark, tmp_path
):
    def restart_job():
        dataclasses.replace(job).run(
            read_file_topic(spark, topic, schema=KAFKA_RECORD_SCHEMA)
        )

    job = new_job(CaptureJob, spark, tmp_path)
    for records in (
        [record(1), record(0, b"junk")],
        [record(1), record(1), record(2, None)],
    ):
        topic = publish(job, make_df(spark, records, KAFKA_RECORD_SCHEMA))
        assert retry_with_injected_failures(restart_job)
    seq_numbers, offsets = zip(*collect_sorted_rows(job.result(), "seq", "msg_offset"))
    assert offsets == (0, 1, 1, 1, 2) and len(set(seq_numbers)) == 5


def test_replay_of_captured_table_matches_streaming_job(spark, tmp_path):
    def run_cli(command, output_dir):
        main([*command.split(), "--output", f"{tmp_path}/{output_dir}"])

    records = [
        (None, payload.encode(), "ads", seq % 3, seq // 3, at(seq), 1)
        for seq, *_, payload, _ in example_messages()
    ]
    make_df(spark, records, KAFKA_SCHEMA).write.parquet(f"{tmp_path}/topic")
    source_args = (
        f"--records {tmp_path}/topic --once --checkpoint {tmp_path}/checkpoint"
    )
    run_cli(f"stream capture {source_args}-1", "captured")
    run_cli(f"stream engagement {source_args}-2 --window-size 3", "live")
    run_cli(
        f"replay --messages {tmp_path}/captured/messages --window-size 3", "replayed"
    )
    run_cli(f"ingest --messages {tmp_path}/captured/messages --strict", "ingested")

    streaming_rows, replayed_rows = (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{job}/report"),
            "ad_id",
            "window_no",
            "avg_score",
        )
        for job in ("live", "replayed")
    )
    assert streaming_rows == replayed_rows and len(streaming_rows) == 2
    assert spark.read.parquet(
        f"{tmp_path}/ingested/messages/kind=events"
    ).count() == len(records)
