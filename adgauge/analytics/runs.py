"""Analysis of latency experiments, based on the text reports written by their runs.

A report line has only a time of day, so a run has at most 86,400 distinct timestamps. Once lines
are aggregated by second or minute, window functions partitioned by run are safe at any scale.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from adgauge.functions.clock import DAY_SECONDS
from adgauge.operators.quantiles import percentiles, value_counts
from adgauge.operators.report import parse_report_lines
from adgauge.operators.skew import HotKeys
from adgauge.storage.workspace import materialize

SETTING_COLUMNS = (
    "window_size",
    "source_tasks",
    "window_tasks",
    "checkpoint_ms",
    "state_store",
)


def parse_run_lines(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Parse each line and add its run's settings, `emitted_ts` and `reject_reason`.

    `emitted_ts` is the first timestamp at or after the run's start that matches the line's time of
    day, and `run_second` is its offset from that start. `reject_reason` is `malformed`,
    `unknown_run` or null.
    """
    run_start = unix_seconds("started_at")
    run_second = pmod(col("second_of_day") - run_start, DAY_SECONDS)
    reject_reason = when(isnull("latency_ms"), "malformed").when(
        run_start.isNull(), "unknown_run"
    )
    return (
        HotKeys(lines, ["run_id"])
        .join(parse_report_lines(lines), runs, "left")
        .withColumns(
            {
                "run_second": run_second,
                "emitted_ts": timestamp_seconds(run_start + run_second),
                "reject_reason": reject_reason,
            }
        )
    )


def compute_latency_stats(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute exact latency statistics per run, including runs with no lines."""
    stats = (
        value_counts(_parse_valid_lines(lines, runs), ["run_id"], "latency_ms")
        .groupBy("run_id")
        .agg(
            _line_count(),
            expr("sum(copies) FILTER (WHERE latency_ms < 0) AS negative_lines"),
            F.min("latency_ms").alias("min_ms"),
            *_latency_percentiles(50, 95, 99),
            F.max("latency_ms").alias("max_ms"),
        )
    )
    all_run_stats = runs.select("run_id").join(stats, "run_id", "left")
    return all_run_stats.fillna(0, ["line_count", "negative_lines"])


def compute_throughput_timeline(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute line count, event count and median latency per run and minute, filling in gaps."""
    minute_keys = ["run_id", "window_size", "minute_no"]
    bucketed_lines = _parse_valid_lines(lines, runs).withColumn(
        "minute_no", expr("int(run_second div 60)")
    )
    active_minutes = (
        value_counts(bucketed_lines, minute_keys, "latency_ms")
        .groupBy(*minute_keys)
        .agg(_line_count(), *_latency_percentiles(50))
    )
    run_window = Window.partitionBy("run_id").orderBy("minute_no")
    gap_start = coalesce(lag("minute_no").over(run_window) + 1, lit(0))
    all_minutes = active_minutes.withColumn(
        "span", sequence(gap_start, "minute_no")
    ).selectExpr(
        "* EXCEPT (minute_no)", "minute_no AS busy_minute", "explode(span) AS minute_no"
    )
    is_active = col("minute_no") == col("busy_minute")
    line_count = when(is_active, col("line_count")).otherwise(0)
    event_count = line_count * col("window_size")
    return all_minutes.select(
        "run_id",
        "minute_no",
        line_count.alias("line_count"),
        event_count.alias("reported_events"),
        F.sum(event_count).over(run_window).alias("cumulative_events"),
        when(is_active, col("p50_ms")).alias("p50_ms"),
    )


def detect_stalls(
    lines: DataFrame, runs: DataFrame, min_seconds: int = 30
) -> DataFrame:
    """Find output gaps of at least `min_seconds` and the time to recover to median latency."""
    valid_lines = materialize(
        _parse_valid_lines(lines, runs).select("run_id", "latency_ms", "emitted_ts")
    )
    medians = (
        value_counts(valid_lines, ["run_id"], "latency_ms")
        .groupBy("run_id")
        .agg(*_latency_percentiles(50))
    )
    per_second_stats = valid_lines.groupBy(
        "run_id", unix_seconds("emitted_ts").alias("second")
    ).agg(
        F.min("latency_ms").alias("lowest_ms"),
        F.max("latency_ms").alias("resume_latency_ms"),
    )
    desc_window = Window.partitionBy("run_id").orderBy(desc("second"))
    second = col("second")
    previous_second = lead("second").over(desc_window)
    recovered_at = F.min(when(col("lowest_ms") <= col("p50_ms"), second)).over(
        desc_window
    )
    gaps = per_second_stats.join(medians, "run_id").select(
        "run_id",
        timestamp_seconds(previous_second).alias("stalled_at"),
        (second - previous_second).alias("stall_seconds"),
        "resume_latency_ms",
        (recovered_at - second).alias("recovery_seconds"),
    )
    return gaps.filter(col("stall_seconds") >= min_seconds)


def compare_settings(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute latency percentiles pooled across runs for each value of each `SETTING_COLUMNS`."""
    group_keys = ["setting", "setting_value"]
    string_settings = [col(name).cast("string").alias(name) for name in SETTING_COLUMNS]
    latency_counts = materialize(
        _parse_valid_lines(lines, runs)
        .groupBy("run_id", *SETTING_COLUMNS, "latency_ms")
        .count()
    )
    unpivoted = latency_counts.unpivot(
        ["run_id", "latency_ms", "count"], string_settings, *group_keys
    )
    runs_per_setting = unpivoted.select(*group_keys, "run_id").distinct()
    return (
        value_counts(unpivoted, group_keys, "latency_ms", weight="count")
        .unionByName(runs_per_setting, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            count("run_id").alias("runs"), _line_count(), *_latency_percentiles(50, 99)
        )
    )


def _parse_valid_lines(lines: DataFrame, runs: DataFrame) -> DataFrame:
    return parse_run_lines(lines, runs).filter("reject_reason IS NULL")


def _line_count() -> Column:
    return F.sum("copies").alias("line_count")


def _latency_percentiles(*percents: int) -> list[Column]:
    return percentiles(
        "latency_ms", {f"p{percent}_ms": percent for percent in percents}
    )
