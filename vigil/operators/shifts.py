"""Lasting changes of level: where two means describe a series best."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_POINTS = 7


def strongest_shift(points: DataFrame, keys: list[str], least: int = LEAST_POINTS) -> DataFrame:
    """Per series: the split into an earlier and a later part that explains most of its variance.

    Both parts have at least ``least`` points.  ``explained`` is the share of
    the squared deviations from the mean that disappears when each part has a
    mean of its own.  Shorter series and constant ones give no row.
    """
    series, at = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("date_col")
    upto = at.rowsBetween(Window.unboundedPreceding, -1)
    # Deviations from the series' mean, so that a high level doesn't cost precision.
    centred = (points.withColumns({"mean": F.avg("metric").over(series), "points": F.count("metric").over(series),
                                   "low": F.min("metric").over(series), "high": F.max("metric").over(series)})
               .where((F.col("points") >= 2 * least) & (F.col("high") > F.col("low")))
               .withColumn("off", F.col("metric") - F.col("mean")))
    summed = centred.withColumns({"before": F.coalesce(F.count("off").over(upto), F.lit(0)), "sum": F.sum("off").over(upto),
                                  "squares": F.sum(F.col("off") * F.col("off")).over(series)})
    after = F.col("points") - F.col("before")
    # The sums of both parts' deviations cancel each other.
    gain = F.col("sum") * F.col("sum") * (1 / F.col("before") + 1 / after)
    splits = (summed.where((F.col("before") >= least) & (after >= least))
              .withColumn("explained", F.round(F.least(gain / F.col("squares"), F.lit(1.0)), 6))
              .withColumn("level_before", F.col("mean") + F.col("sum") / F.col("before"))
              .withColumn("level_after", F.col("mean") - F.col("sum") / after))
    best = F.max_by(F.struct("points", F.col("date_col").alias("shifted_at"), "level_before", "level_after", "explained"),
                    F.struct("explained", (-F.unix_micros(F.col("date_col").cast("timestamp"))).alias("order"))).alias("best")
    return splits.groupBy(*keys).agg(best).select(*keys, "best.*")
