"""Queries that run latency experiments and analyze reports from previous runs."""

from pyspark.sql import DataFrame, SparkSession

from adgauge.analytics import runs
from adgauge.jobs.ingest import ingest_report_lines
from adgauge.plans.settings import SHORT_WINDOW_SIZE
from adgauge.sources.catalog import AD_MESSAGES, JOB_RUNS, REPORT_LINES
from adgauge.storage.workspace import new_scratch_path
from adgauge.streaming.experiment import TrialConfig, run_experiment


def latency_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the streaming job at baseline, then with smaller windows, fewer tasks and fewer checkpoints."""
    num_tasks = max(spark.sparkContext.defaultParallelism, 2)
    trials = [
        TrialConfig(SHORT_WINDOW_SIZE, num_tasks, checkpoint_ms=100),
        TrialConfig(SHORT_WINDOW_SIZE // 5, num_tasks, checkpoint_ms=100),
        TrialConfig(SHORT_WINDOW_SIZE, num_tasks // 2, checkpoint_ms=100),
        TrialConfig(SHORT_WINDOW_SIZE, num_tasks, checkpoint_ms=3000),
    ]
    output_path = new_scratch_path(spark, "experiment")
    return run_experiment(AD_MESSAGES.read(spark, data_dir), output_path, trials)


def report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the text reports into a typed table, with a full timestamp for every line."""
    output_path = new_scratch_path(spark, "reports")
    return ingest_report_lines(
        *_read_lines_and_runs(spark, data_dir), output_path
    ).drop("line_text")


def run_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles for each run."""
    return runs.compute_latency_stats(*_read_lines_and_runs(spark, data_dir))


def run_throughput_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute metrics for each run; a rising median latency indicates growing lag."""
    return runs.compute_throughput_timeline(*_read_lines_and_runs(spark, data_dir))


def run_stall_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stalls in each run's output and measure their recovery time."""
    return runs.detect_stalls(*_read_lines_and_runs(spark, data_dir))


def run_setting_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group runs by the value of each setting to show which settings affect latency."""
    return runs.compare_settings(*_read_lines_and_runs(spark, data_dir))


def _read_lines_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return REPORT_LINES.read(spark, data_dir), JOB_RUNS.read(spark, data_dir)
