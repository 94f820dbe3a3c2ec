"""Capture Spark task metrics for part of a test using a temporary event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    """Input, shuffle read and shuffle write record counts for a completed task."""

    scanned: int
    shuffled_in: int
    shuffled_out: int


@contextmanager
def logged_tasks(spark: SparkSession, base_dir: Path) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with metrics for the tasks run inside the block."""
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    log_dir = base_dir / "event-log"
    log_dir.mkdir()
    conf = spark_context.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        spark_context.hadoopConfiguration(),
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    tasks: list[Task] = []
    try:
        yield tasks
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "tasks").read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            tasks.append(
                Task(
                    metrics["Input Metrics"]["Records Read"],
                    metrics["Shuffle Read Metrics"]["Total Records Read"],
                    metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
                )
            )
