"""Replay stored messages through a streaming job to simulate a live topic."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, spark_partition_id
from pyspark.sql.streaming.listener import StreamingQueryProgress

from adgauge.sources.catalog import AD_MESSAGES
from adgauge.sources.topic import MAX_BATCH_MESSAGES, MESSAGES_PER_TASK, read_file_topic
from adgauge.storage.files import Folder
from adgauge.storage.workspace import scratch_folder
from adgauge.streaming.job import StreamJob

_MIN_FILES_PER_DELIVERY = 4
_STAGED_DELIVERY_PREFIX = "delivery="


class StagedTopic:
    """A file-based topic that publishes stored messages one batch (a "delivery") at a time.

    Messages are range-partitioned by `order` into at least `min_deliveries` deliveries of similar
    size, with more added as needed to limit each to roughly `max_messages`. Messages with equal
    `order` values go into the same delivery.
    """

    def __init__(
        self,
        messages: DataFrame,
        path: str,
        order: str | list[str],
        min_deliveries: int,
        max_messages: int,
    ):
        num_messages = messages.count()
        num_deliveries = max(min_deliveries, math.ceil(num_messages / max_messages))
        files_per_delivery = max(
            _MIN_FILES_PER_DELIVERY,
            math.ceil(num_messages / num_deliveries / MESSAGES_PER_TASK),
        )
        partitioned_df = messages.repartitionByRange(
            num_deliveries * files_per_delivery, order
        )
        deliveries_df = partitioned_df.withColumn(
            "delivery", floor(spark_partition_id() / files_per_delivery)
        )
        deliveries_df.write.partitionBy("delivery").parquet(f"{path}/messages")

        self._path = f"{path}/messages"
        self._folder = Folder(messages.sparkSession, self._path)
        self._folder.make_subfolder("arrived-before")
        staged_dirs = (
            name
            for name in self._folder.names()
            if name.startswith(_STAGED_DELIVERY_PREFIX)
        )
        self.deliveries = sorted(
            int(name.removeprefix(_STAGED_DELIVERY_PREFIX)) for name in staged_dirs
        )

    def deliver(self, delivery_no: int) -> None:
        """Publish all files of a delivery at once so that they form a single micro-batch."""
        self._folder.rename(
            f"{_STAGED_DELIVERY_PREFIX}{delivery_no}", f"arrived-{delivery_no}"
        )

    def take_back(self, delivery_no: int) -> None:
        """Move a delivery back to staging so that a job with another checkpoint can replay it."""
        self._folder.rename(
            f"arrived-{delivery_no}", f"{_STAGED_DELIVERY_PREFIX}{delivery_no}"
        )

    def read(self, spark: SparkSession, schema: str = AD_MESSAGES.schema) -> DataFrame:
        """Return a streaming DataFrame of the delivered messages."""
        delivered_glob = f"{self._path}/arrived-*"
        return read_file_topic(
            spark, delivered_glob, max_batch_bytes=None, schema=schema
        )


@contextmanager
def staged_topic(
    messages: DataFrame,
    order: str | list[str],
    min_deliveries: int,
    max_messages: int = MAX_BATCH_MESSAGES,
) -> Iterator[StagedTopic]:
    """Yield a `StagedTopic` backed by a temporary directory."""
    with scratch_folder(messages.sparkSession, "topic") as path:
        yield StagedTopic(messages, path, order, min_deliveries, max_messages)


def replay_messages(
    job: StreamJob, messages: DataFrame, max_batch_messages: int = MAX_BATCH_MESSAGES
) -> list[StreamingQueryProgress]:
    """Replay all messages in `job.order`, in two or more micro-batches of bounded size.

    The job runs to completion after each delivery, so every delivery after the first restarts it
    from the checkpoint. This preserves ordering on any file system, regardless of file
    modification times.
    """
    progress = []
    with staged_topic(messages, job.order, 2, max_batch_messages) as topic:
        for delivery_no in topic.deliveries:
            topic.deliver(delivery_no)
            progress += job.run(topic.read(job.spark, job.input_schema))
    return progress
