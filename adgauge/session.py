"""SparkSession builders with defaults tuned for the jobs. The defaults do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike the default INT96, this type has min/max statistics for data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing a Python call site per column slows down planning for every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and iterations repeat their plans. These two settings let them hit the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; `settings` take precedence over the defaults."""
    conf = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("adgauge").config(map=conf).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**local_conf, **(settings or {})})
