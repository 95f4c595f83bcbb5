"""Alarms an alert would have raised over the whole history of its source.

Each step is predicted from the one before it, by a line fitted to the steps of
the alert's training window just before: a regression over a time range that
moves along the series.  Sums of squares are taken around the range's own means,
so they stay accurate for large figures that vary little.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.stats import band_z
from vigil.functions.timeparts import micros

LEAST_PAIRS = 8
DAY_US = 86_400_000_000
# Differences below these shares of the figures (or of their sums of squares) are rounding.
ROUNDING, ROUNDING_OF_SQUARES = 1e-9, 1e-13


def _over_window(pairs: DataFrame, days: int) -> DataFrame:
    """Score the pairs of alerts with a training window of ``days``."""
    earlier = (Window.partitionBy("alert_name", "group_cols").orderBy("at")
               .rangeBetween(-(days * DAY_US - 1), -1))
    measured = pairs.withColumns({
        "n": F.count("x").over(earlier), "mean_x": F.avg("x").over(earlier), "mean_y": F.avg("metric").over(earlier),
        "xx": F.var_pop("x").over(earlier), "yy": F.var_pop("metric").over(earlier),
        "xy": F.covar_pop("x", "metric").over(earlier)})
    slope = F.col("xy") / F.col("xx")
    left = F.col("yy") - slope * F.col("xy")              # mean square that the line leaves
    exact = left <= ROUNDING_OF_SQUARES * (F.col("yy") + F.pow("mean_y", F.lit(2)) * ROUNDING)
    return (measured.where((F.col("n") >= LEAST_PAIRS) & (F.col("xx") > 0))
            .withColumn("expected", F.col("mean_y") + slope * (F.col("x") - F.col("mean_x")))
            .withColumn("stderr", F.when(exact, F.lit(0.0)).otherwise(F.sqrt(left * F.col("n") / (F.col("n") - 2)))))


def replay(steps: DataFrame, alerts: list) -> DataFrame:
    """One row per alert, series and step that follows a step and eight earlier pairs.

    ``steps`` are ``step_means`` by alert and series.  Later steps never change an earlier one's row.
    """
    by_step = Window.partitionBy("alert_name", "group_cols").orderBy("step")
    pairs = (steps.withColumn("at", micros(F.col("date_col")))
             .withColumn("x", F.when(F.lag("step").over(by_step) == F.col("step") - 1, F.lag("metric").over(by_step)))
             .where(F.col("x").isNotNull()))
    by_days: dict[int, list] = {}
    for alert in alerts:
        by_days.setdefault(int(alert.train_window_days), []).append(alert)
    parts = []
    for days, users in by_days.items():
        limit = F.coalesce(*[F.when(F.col("alert_name") == a.alert_name, F.lit(band_z(a.anomaly_threshold))) for a in users])
        apart = F.abs(F.col("metric") - F.col("expected"))
        rounding = ROUNDING * (F.abs("metric") + F.abs("expected"))
        scored = _over_window(pairs.where(F.col("alert_name").isin([a.alert_name for a in users])), days)
        parts.append(scored.withColumn("is_anomaly", F.when(F.col("stderr") == 0, apart > rounding)
                                       .otherwise(apart > limit * F.col("stderr"))))
    return reduce(DataFrame.unionByName, parts).select(
        "alert_name", "group_cols", "date_col", "metric", "expected", "stderr", "is_anomaly")
