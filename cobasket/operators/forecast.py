"""Forecasts of weekly orders by exponential smoothing.

A forecast is a weighted mean of the weeks before it, in which each week counts
for a fixed share of the week after it.  That share, the decay, is the one that
would have forecast the earlier weeks best, over all products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Decays to choose from: 0 repeats the last week, 1 is the plain mean.
DECAYS = [0.0, 0.2, 0.4, 0.6, 0.7, 0.8, 0.9, 1.0]


def smoothed(weeks: Column, decay: Column) -> Column:
    """The weighted mean of an array of weeks, oldest first; 0 if there are none."""
    total = F.aggregate(weeks, F.lit(0.0), lambda sum_, n: sum_ * decay + n)
    weight = F.aggregate(weeks, F.lit(0.0), lambda sum_, n: sum_ * decay + 1)
    return F.coalesce(F.try_divide(total, weight), F.lit(0.0))


def best_decay(series: DataFrame, horizon: int) -> float:
    """The decay with the least squared error over all earlier weeks, each forecast up to ``horizon`` weeks ahead.

    ``series`` has the weekly counts of a product in an array ``weeks``,
    oldest first.  Where nothing can be compared, all weeks count the same.
    """
    cuts = series.where(F.size("weeks") > 1).select("weeks", F.explode(F.expr("sequence(1, size(weeks) - 1)")).alias("known"))
    tried = cuts.withColumn("decay", F.explode(F.lit(DECAYS)))
    forecast = smoothed(F.slice("weeks", F.lit(1), F.col("known")), F.col("decay"))
    came = F.slice("weeks", F.col("known") + 1, F.lit(horizon))
    error = F.aggregate(came, F.lit(0.0), lambda sum_, n: sum_ + (n - F.col("forecast")) * (n - F.col("forecast")))
    errors = tried.withColumn("forecast", forecast).groupBy("decay").agg(F.sum(error).alias("error"))
    best = errors.orderBy("error", F.desc("decay")).first()
    return best.decay if best else 1.0
