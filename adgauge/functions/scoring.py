"""Event scoring and the engagement rule for windows of events.

An event's `watched` is the fraction of the video that was played, as a 32-bit float. Clicks have
no watched fraction and are encoded as -1 or null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, greatest, isnan, least, lit, nanvl, when

from adgauge.functions.numeric import ColumnOrName, as_column

# Scoring rules: the `watched` sentinel for a click, the value of a click (as score and as points),
# the points for a full watch, and the mean score that an engaged window must exceed.
CLICK_SENTINEL = -1.0
CLICK_SCORE = 10
FULL_WATCH_POINTS = 5
ENGAGEMENT_THRESHOLD = 0.05

_MIN_POINTS = -(2**31)
_MAX_POINTS = 2**31 - 1


def is_click(watched: ColumnOrName = "watched") -> Column:
    """Check whether the event is a click; never null."""
    watched = as_column(watched)
    return watched.isNull() | (watched == CLICK_SENTINEL)


def is_watch(watched: ColumnOrName = "watched") -> Column:
    """Check whether the event is a watch with a fraction in [0, 1]; never null."""
    watched = as_column(watched)
    return watched.isNotNull() & watched.between(0, 1)


def is_valid_watched(watched: ColumnOrName = "watched") -> Column:
    """Check whether the event is a click or a watch, rather than invalid player telemetry."""
    return is_click(watched) | is_watch(watched)


def score(
    watched: ColumnOrName = "watched", click_score: float = CLICK_SCORE
) -> Column:
    """Return `click_score` for a click, else the watched fraction as a double (not validated)."""
    return when(is_click(watched), float(click_score)).otherwise(as_column(watched))


def points(
    watched: ColumnOrName = "watched",
    click_points: int = CLICK_SCORE,
    full_watch_points: int = FULL_WATCH_POINTS,
) -> Column:
    """Score an event on the integer scale used by category profiles.

    The product is computed in float32, where 0.7 * 5 is exactly 3.5; in float64 it is slightly less
    and would round down. Ties round up, NaN scores 0 and the result is clamped to the int range.
    """
    product = as_column(watched).cast("float") * lit(full_watch_points).cast("float")
    shifted = nanvl(product.cast("double"), lit(0.0)) + 0.5
    clamped = least(greatest(shifted, lit(_MIN_POINTS)), lit(_MAX_POINTS))
    return when(is_click(watched), click_points).otherwise(floor(clamped).cast("int"))


def mean_score(
    score_sum: ColumnOrName = "score_sum", event_count: ColumnOrName = "event_count"
) -> Column:
    """Return the mean score in double precision, or null if there are no events."""
    event_count = as_column(event_count)
    return when(event_count > 0, as_column(score_sum) / event_count)


def reported_score(
    score_sum: ColumnOrName = "score_sum", event_count: ColumnOrName = "event_count"
) -> Column:
    """Return the mean score rounded to float32, as shown in reports."""
    return mean_score(score_sum, event_count).cast("float")


def is_engaged(
    mean: ColumnOrName, threshold: Column | float = ENGAGEMENT_THRESHOLD
) -> Column:
    """Check whether a mean score, rounded to float32, exceeds the threshold; never null.

    After rounding, a mean of exactly 1/20 exceeds 0.05. NaN returns false, even though Spark orders
    it above every number.
    """
    rounded = as_column(mean).cast("float").cast("double")
    return rounded.isNotNull() & ~isnan(rounded) & (rounded > threshold)
