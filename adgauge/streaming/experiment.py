"""Benchmarks of the streaming engagement job under different configurations."""

import dataclasses
import time
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, expr, lit, try_divide, zeroifnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from adgauge.functions.clock import SECOND_MS
from adgauge.operators.quantiles import percentiles, value_counts
from adgauge.storage.tables import create_table
from adgauge.storage.workspace import releasing_intermediates, scratch_folder
from adgauge.streaming.engagement import EngagementJob
from adgauge.streaming.playback import StagedTopic, staged_topic

MIN_BATCHES = 3
# One micro-batch that starts with empty state, and one that loads saved windows.
_WARM_UP_BATCHES = 2
_POLL_SECONDS = 0.05


@dataclasses.dataclass(frozen=True)
class TrialConfig:
    """Configuration for a single trial.

    `checkpoint_ms` is the trigger interval; 0 starts a micro-batch as soon as messages are
    available. Every micro-batch ends with a checkpoint.
    """

    window_size: int
    window_tasks: int
    checkpoint_ms: int


class _BatchMetrics(NamedTuple):
    delivered_ms: int
    progress: StreamingQueryProgress


@releasing_intermediates
def run_experiment(
    messages: DataFrame,
    output: str,
    trials: Sequence[TrialConfig],
    min_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Run the job over all messages once per trial and write one row per trial to `measurements`.

    The messages are split into input batches once, and every trial receives all of them. Trials
    run sequentially to avoid interference, after an untimed cluster warm-up on the first batches.
    Each trial is a single streaming query that receives the next batch as soon as it finishes the
    previous one. A window's latency is measured from the delivery of its last message to its
    report: it includes the wait for the next trigger, but not the age of the stored events.
    `output` must be a new directory.
    """
    spark, summaries = messages.sparkSession, []
    with staged_topic(messages, EngagementJob.order, min_batches) as topic:
        with scratch_folder(spark, "warm-up") as warm_up_dir:
            warm_up_trial = dataclasses.replace(trials[0], checkpoint_ms=0)
            _run_trial(
                spark,
                topic,
                topic.deliveries[:_WARM_UP_BATCHES],
                warm_up_dir,
                warm_up_trial,
            )
        for trial_no, trial in enumerate(trials):
            trial_result = _run_trial(
                spark, topic, topic.deliveries, f"{output}/trial-{trial_no}", trial
            )
            summaries.append(_summarize_trial(trial_no, trial, *trial_result))
    return create_table(
        reduce(DataFrame.unionByName, summaries), f"{output}/measurements"
    )


def _run_trial(
    spark: SparkSession,
    topic: StagedTopic,
    deliveries: Sequence[int],
    trial_dir: str,
    trial: TrialConfig,
) -> tuple[DataFrame, list[_BatchMetrics]]:
    job = EngagementJob(
        spark,
        f"{trial_dir}/output",
        f"{trial_dir}/state",
        window_size=trial.window_size,
    )
    trial_job = dataclasses.replace(job, spark=_build_trial_session(spark, trial))
    batch_metrics = []
    (query,) = trial_job.start(
        topic.read(trial_job.spark), trial.checkpoint_ms / SECOND_MS
    )
    try:
        for batch_id, delivery in enumerate(deliveries):
            delivered_ms = int(time.time() * SECOND_MS)
            topic.deliver(delivery)
            batch_metrics.append(
                _BatchMetrics(delivered_ms, _await_batch(query, batch_id))
            )
    finally:
        query.stop()
    for delivery in deliveries:
        topic.take_back(delivery)
    return job.result(), batch_metrics


def _build_trial_session(spark: SparkSession, trial: TrialConfig) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", trial.window_tasks)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def _await_batch(query: StreamingQuery, batch_id: int) -> StreamingQueryProgress:
    while not query.awaitTermination(_POLL_SECONDS):
        for progress in query.recentProgress:
            if progress.batchId == batch_id and "addBatch" in progress.durationMs:
                return progress
    raise RuntimeError("the job was stopped in the middle of a trial")


def _summarize_trial(
    trial_no: int,
    trial: TrialConfig,
    report: DataFrame,
    batch_metrics: list[_BatchMetrics],
) -> DataFrame:
    num_input_rows = sum(batch.progress.numInputRows for batch in batch_metrics)
    busy_s = sum(batch.progress.batchDuration for batch in batch_metrics) / SECOND_MS
    # Deliveries and reports alternate, so a window's delivery is the latest one before its report.
    reported_ms = col("latency_ms") + col("max_event_ms")
    delivery_times = lit([batch.delivered_ms for batch in batch_metrics]).cast(
        "array<bigint>"
    )
    delivered_ms = array_max(F.filter(delivery_times, lambda ms: ms <= reported_ms))
    latencies = report.select((reported_ms - delivered_ms).alias("waited_ms"))
    return value_counts(latencies, [], "waited_ms").select(
        lit(trial_no).alias("trial_no"),
        *(lit(value).alias(name) for name, value in dataclasses.asdict(trial).items()),
        lit(len(batch_metrics)).alias("batches"),
        lit(num_input_rows).cast("bigint").alias("messages"),
        zeroifnull(F.sum("copies")).alias("reported_windows"),
        lit(busy_s).alias("busy_seconds"),
        try_divide(lit(num_input_rows), lit(busy_s)).alias("messages_per_second"),
        expr("sum(waited_ms * copies) / sum(copies) AS avg_latency_ms"),
        F.min("waited_ms").alias("min_latency_ms"),
        *percentiles(
            "waited_ms", {f"p{percent}_latency_ms": percent for percent in (50, 95, 99)}
        ),
        F.max("waited_ms").alias("max_latency_ms"),
    )
