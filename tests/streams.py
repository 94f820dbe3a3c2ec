"""Helpers for running streaming jobs against a file-based topic next to their output directory."""

import dataclasses
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from adgauge.sources.topic import read_file_topic
from adgauge.streaming.job import StreamJob
from tests.builders import make_messages_df
from tests.failures import retry_with_injected_failures


def new_job(
    kind: type[StreamJob], spark: SparkSession, base_dir: Path, **options
) -> StreamJob:
    return kind(spark, f"{base_dir}/output", f"{base_dir}/checkpoint", **options)


def publish(job: StreamJob, messages: DataFrame | Sequence[tuple]) -> str:
    """Append the messages to the job's topic as one file and return the topic directory."""
    if not isinstance(messages, DataFrame):
        messages = make_messages_df(job.spark, messages)
    topic_dir = f"{job.output}-topic"
    messages.coalesce(1).write.mode("append").parquet(topic_dir)
    return topic_dir


def restart(job: StreamJob, topic_dir: str) -> None:
    """Process pending messages with a fresh job instance that relies only on persisted state."""
    dataclasses.replace(job).run(read_file_topic(job.spark, topic_dir))


def deliver(job: StreamJob, *batches: DataFrame | Sequence[tuple]) -> None:
    """Run one micro-batch per entry in `batches`, restarting the job before each."""
    for messages in batches:
        restart(job, publish(job, messages))


def split_into_ranges(
    df: DataFrame, order_column: str, num_ranges: int
) -> list[DataFrame]:
    """Split `df` into contiguous ranges of similar row count on an integer or timestamp column."""
    sort_key = col(order_column).cast("bigint")
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    bounds = df.select(percentile_approx(sort_key, quantiles, 10 * num_ranges)).first()[
        0
    ]
    inner_ranges = [
        (sort_key >= low) & (sort_key < high) for low, high in pairwise(bounds)
    ]
    return [
        df.filter(predicate)
        for predicate in (sort_key < bounds[0], *inner_ranges, sort_key >= bounds[-1])
    ]


def replay_with_failures(job: StreamJob, messages: DataFrame) -> None:
    """Run three micro-batches and an empty one, injecting repeated failures into the second."""
    first, second, third = split_into_ranges(messages, job.order, 3)
    deliver(job, first)
    topic_dir = publish(job, second)
    assert retry_with_injected_failures(lambda: restart(job, topic_dir))
    deliver(job, [], third)
