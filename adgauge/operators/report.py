"""Build, format and parse the latency report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    explode,
    format_string,
    get,
    length,
    lit,
    split,
    try_subtract,
    unix_millis,
    when,
)

from adgauge.functions.clock import format_time_of_day
from adgauge.functions.numeric import ColumnOrName
from adgauge.functions.scoring import ENGAGEMENT_THRESHOLD, is_engaged, reported_score

# Output format of a text report line, and the pattern that validates it when parsing.
LINE_FORMAT = "(%s,%s,%s,%s)"
LINE_FIELDS = ("latency_ms", "category", "avg_score", "emitted_at")
LINE_PATTERN = (
    r"\A\(-?[0-9]{1,18},[^,]*,(?:[0-9]+\.[0-9]+(?:E-?[0-9]+)?|Infinity),"
    r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\)\z"
)


def filter_engaged_windows(
    summaries: DataFrame, threshold: float = ENGAGEMENT_THRESHOLD
) -> DataFrame:
    """Add `avg_score` and keep only the windows that pass the engagement threshold."""
    scored_df = summaries.withColumn("avg_score", reported_score())
    return scored_df.filter(is_engaged("avg_score", threshold))


def build_latency_report(
    summaries: DataFrame,
    clock: ColumnOrName | None = None,
    threshold: float = ENGAGEMENT_THRESHOLD,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per engaged window, with the `keep` columns followed by `LINE_FIELDS`.

    Latency is measured from the window's latest event to `clock`: the current time by default,
    or the window's close time in a replay. It is null on 64-bit overflow.
    """
    clock = current_timestamp() if clock is None else clock
    return filter_engaged_windows(summaries, threshold).select(
        *keep,
        try_subtract(unix_millis(clock), "max_event_ms").alias("latency_ms"),
        "category",
        "avg_score",
        format_time_of_day(clock).alias("emitted_at"),
    )


def report_line() -> Column:
    """Format a report row as a line of text."""
    return format_string(LINE_FORMAT, *LINE_FIELDS).alias("report_line")


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text` into `latency_ms`, `category`, `avg_score` and `second_of_day`.

    All four are null for a malformed line and non-null otherwise.
    """
    text = col("line_text")
    inner_text = text.substr(lit(2), length(text) - 2)
    fields = when(text.rlike(LINE_PATTERN), split(inner_text, ","))
    # The generator blocks predicate pushdown, so downstream filters do not re-evaluate the regex.
    split_df = lines.withColumn("_fields", explode(array(fields)))
    hours, minutes, seconds = (
        get("_fields", 3).substr(pos, 2).cast("int") for pos in (1, 4, 7)
    )
    return split_df.withColumns(
        {
            "latency_ms": get("_fields", 0).cast("bigint"),
            "category": get("_fields", 1),
            "avg_score": get("_fields", 2).cast("float"),
            "second_of_day": hours * 3600 + minutes * 60 + seconds,
        }
    ).drop("_fields")
