"""Empirical Bayes smoothing that shrinks low-volume ads' click rates toward the global rate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from adgauge.functions.numeric import log_gamma
from adgauge.functions.scoring import is_click
from adgauge.storage.workspace import materialize

PRIOR_STRENGTHS = tuple(2**power for power in range(13))
_LIKELIHOOD_TOLERANCE = 1e-9


def compute_smoothed_click_rates(events: DataFrame) -> DataFrame:
    """Return each ad's click rate after adding `prior_strength` pseudo-events at the global rate."""
    ad_counts = materialize(
        events.filter("ad_id IS NOT NULL")
        .groupBy("ad_id")
        .agg(count("*").alias("events"), count_if(is_click()).alias("clicks"))
    )
    global_rate = ad_counts.select(F.sum("clicks") / F.sum("events")).first()[0] or 0.0
    strength = fit_prior_strength(ad_counts, global_rate)
    click_rate = (col("clicks") + strength * global_rate) / (col("events") + strength)
    return ad_counts.withColumns(
        {"prior_strength": lit(strength), "click_rate": click_rate}
    )


def fit_prior_strength(ad_counts: DataFrame, global_rate: float) -> int:
    """Return the smallest of `PRIOR_STRENGTHS` that maximizes the beta-binomial likelihood."""
    if not 0 < global_rate < 1:
        return PRIOR_STRENGTHS[0]
    strength = col("strength")
    events = col("events")
    clicks = col("clicks")

    def rising_factorial(sign: int, base: Column, length: Column) -> Column:
        return struct(
            lit(sign).alias("sign"), base.alias("base"), length.alias("length")
        )

    # The binomial coefficient is omitted because it is the same for every strength.
    factors = array(
        rising_factorial(1, strength * global_rate, clicks),
        rising_factorial(1, strength * (1 - global_rate), events - clicks),
        rising_factorial(-1, strength.cast("double"), events),
    )
    log_factor = col("sign") * (
        log_gamma(col("base") + col("length")) - log_gamma("base")
    )
    num_ads = F.sum(when(col("sign") < 0, col("count")))
    log_likelihoods = dict(
        ad_counts.groupBy("events", "clicks")
        .count()
        .withColumn("strength", explode(lit(list(PRIOR_STRENGTHS))))
        .select("strength", "count", inline(factors))
        .groupBy("strength")
        .agg(F.sum(col("count") * log_factor) / num_ads)
        .collect()
    )
    threshold = max(log_likelihoods.values()) - _LIKELIHOOD_TOLERANCE
    return min(
        candidate
        for candidate, log_likelihood in log_likelihoods.items()
        if log_likelihood >= threshold
    )
