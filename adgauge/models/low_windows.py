"""Forecast low-engagement windows from the preceding windows with logistic regression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    when,
)

from adgauge.functions.numeric import is_finite
from adgauge.functions.scoring import ENGAGEMENT_THRESHOLD, is_engaged, mean_score
from adgauge.storage.workspace import materialize

HISTORY_WINDOWS = 4
# Mean scores are clipped to this range; outside it, engagement is clearly low or clearly high.
_LOWEST_MEAN, _HIGHEST_MEAN = 0.01, 1.0


def forecast_low_windows(
    windows: DataFrame, is_training: Column, threshold: float = ENGAGEMENT_THRESHOLD
) -> DataFrame:
    """Train on the complete windows that match `is_training`, and forecast the rest.

    Returns the actual `is_low` label and the predicted `low_probability`. An ad's first window has
    no history and is excluded. If there is no training data, every probability is 0.5.
    """
    examples = materialize(_build_examples(windows, is_training, threshold))
    training = examples.filter("is_training")
    targets = examples.filter("is_target")
    if training.isEmpty():
        return targets.select(
            "ad_id", "window_no", "is_low", lit(0.5).alias("low_probability")
        )
    estimator = LogisticRegression(regParam=0.005, maxIter=20, tol=1e-3)
    model = estimator.fit(training.withColumn("label", col("is_low").cast("double")))
    probability = vector_to_array(col("probability"))[1].alias("low_probability")
    return model.transform(targets).select("ad_id", "window_no", "is_low", probability)


def _build_examples(
    windows: DataFrame, is_training: Column, threshold: float
) -> DataFrame:
    """Build each window's `features` from the labels and log mean scores of the preceding windows.

    Each window is exploded onto its next few successors, which avoids a per-ad sort. A single click
    raises a window far above the threshold, so the lowest recent score is an informative feature.
    """
    mean = mean_score()
    log_mean = log(least(greatest(mean, lit(_LOWEST_MEAN)), lit(_HIGHEST_MEAN)))
    lagged = windows.select(
        "ad_id",
        "window_no",
        is_training.alias("is_training"),
        (~is_engaged(mean, threshold)).alias("is_low"),
        when(is_finite(mean), log_mean).alias("level"),
        explode(lit(list(range(HISTORY_WINDOWS + 1)))).alias("age"),
    )
    features = (
        "max(level) FILTER (WHERE age = 1)",
        "avg(level) FILTER (WHERE age > 0)",
        "min(level) FILTER (WHERE age > 0)",
        "max(level) FILTER (WHERE age > 0)",
        "avg(double(is_low)) FILTER (WHERE age > 0)",
    )
    vector = array_to_vector(
        array(*(expr(f"coalesce({feature}, 0)") for feature in features))
    )
    return (
        lagged.groupBy("ad_id", (col("window_no") + col("age")).alias("window_no"))
        .agg(
            expr("bool_and(is_training) AS is_training"),
            expr("bool_or(age = 0 AND NOT is_training) AS is_target"),
            expr("max(is_low) FILTER (WHERE age = 0) AS is_low"),
            vector.alias("features"),
        )
        .filter("window_no > 0 AND is_low IS NOT NULL")
    )
