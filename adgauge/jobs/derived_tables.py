"""Jobs that build smaller derived tables for downstream jobs to read instead of the source."""

from pyspark.sql import DataFrame

from adgauge.analytics.audiences import build_daily_sketches
from adgauge.analytics.quality import deduplicate_events
from adgauge.functions.clock import to_utc_date
from adgauge.functions.scoring import ENGAGEMENT_THRESHOLD, is_engaged, mean_score
from adgauge.operators.count_windows import WINDOW_SIZE, summarize_complete_windows
from adgauge.operators.profiles import build_profiles, merge_profiles
from adgauge.storage.tables import create_table, replace_table


def write_window_summaries(
    events: DataFrame,
    output: str,
    window_size: int = WINDOW_SIZE,
    threshold: float = ENGAGEMENT_THRESHOLD,
) -> DataFrame:
    """Overwrite `summaries` with one row per complete count window, engaged or not."""
    summaries_df = summarize_complete_windows(events, window_size).select(
        "ad_id",
        "window_no",
        "max_event_ms",
        "category",
        "score_sum",
        "event_count",
        "last_seq",
    )
    flagged_df = summaries_df.withColumn("engaged", is_engaged(mean_score(), threshold))
    return replace_table(flagged_df, output, "summaries")


def store_daily_profiles(events: DataFrame, output: str) -> DataFrame:
    """Create the `daily_profiles` table, with one category profile per ad and arrival date."""
    dated_df = events.filter("ad_id IS NOT NULL").withColumn(
        "arrival_date", to_utc_date("arrived_at")
    )
    profiles_df = build_profiles(dated_df, ["ad_id", "arrival_date"])
    return create_table(profiles_df, f"{output}/daily_profiles")


def store_merged_profiles(profiles: DataFrame, output: str) -> DataFrame:
    """Create the `merged_profiles` table, merging each ad's distinct profiles into one."""
    deduplicated_df = profiles.filter("ad_id IS NOT NULL").distinct()
    merged_df = merge_profiles(deduplicated_df, ["ad_id"], "profile_id")
    return create_table(merged_df, f"{output}/merged_profiles")


def store_viewer_sketches(events: DataFrame, output: str) -> DataFrame:
    """Create the `viewer_sketches` table, used to estimate reach over any set of days."""
    return create_table(build_daily_sketches(events), f"{output}/viewer_sketches")


def store_distinct_events(events: DataFrame, output: str) -> DataFrame:
    """Create the `distinct_events` table: the archive without duplicates from reloads and resends."""
    return create_table(deduplicate_events(events), f"{output}/distinct_events")
