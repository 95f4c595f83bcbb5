"""First-order autoregressive model fitted with SQL aggregates.

y(d) = intercept + slope * y(d-1) + e, fitted by ordinary least squares per
series.  Everything is expressed as joins and grouped aggregates:

* pairs are an equi-join of the daily series with itself shifted by a day;
* slope and intercept come from ``regr_slope`` / ``regr_intercept``;
* the residual sum of squares is a second aggregate over the pairs joined
  to their series' coefficients (exact residuals, no cancellation);
* forecasts iterate the recursion with ``aggregate`` over a step sequence.

It is the fixed-order model: its output can be stated in SQL, and it shares
the band arithmetic and classification with the automatic model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions import classify
from vigil.functions.stats import band_columns, band_z


def pairs(y: DataFrame, key: str, day: str = "day", value: str = "y") -> DataFrame:
    """(key, day, x = y(day-1), y = y(day)) for consecutive days."""
    prev = y.select(key, F.date_add(F.col(day), 1).alias(day), F.col(value).alias("x"))
    return y.select(key, day, F.col(value).alias("y")).join(prev, [key, day])


def fit(p: DataFrame, key: str) -> DataFrame:
    """Per series: n_pairs, intercept, slope and residual standard error."""
    coef = p.groupBy(key).agg(F.count(F.lit(1)).alias("n_pairs"),
                              F.regr_intercept("y", "x").alias("intercept"),
                              F.regr_slope("y", "x").alias("slope"))
    resid = F.col("y") - F.col("intercept") - F.col("slope") * F.col("x")
    sse = (p.join(coef.where(F.col("slope").isNotNull()), key)
           .groupBy(key).agg(F.sum(resid * resid).alias("sse")))
    stderr = F.when((F.col("n_pairs") >= 3) & F.col("slope").isNotNull(),
                    F.sqrt(F.col("sse") / (F.col("n_pairs") - 2)))
    return (coef.join(sse, key, "left")
            .select(key, "n_pairs", "intercept", "slope", stderr.alias("stderr")))


def _scored(df: DataFrame, metric: Column, expected: Column, se: Column, z: float) -> DataFrame:
    bands = band_columns(metric, expected, se, z)
    out = df.withColumn("lower_bound", bands["lower_bound"]).withColumn(
        "upper_bound", bands["upper_bound"])
    return (out.withColumn("is_anomaly", (metric < F.col("lower_bound")) | (metric > F.col("upper_bound")))
            .withColumn("anomaly_probability", bands["anomaly_probability"])
            .withColumn("direction", classify.direction(metric, F.col("lower_bound"),
                                                       F.col("upper_bound"))))


def in_sample(p: DataFrame, model: DataFrame, key: str, threshold: float = 0.95) -> DataFrame:
    """Score every day that ends a pair against its one-step prediction."""
    m = model.where(F.col("stderr").isNotNull())
    df = (p.join(m, key)
          .withColumn("metric", F.col("y"))
          .withColumn("expected", F.col("intercept") + F.col("slope") * F.col("x")))
    return _scored(df, F.col("metric"), F.col("expected"), F.col("stderr"), band_z(threshold))


def _iterate(start: Column, steps: Column) -> Column:
    """intercept + slope * previous, applied ``steps`` times from ``start``."""
    return F.aggregate(F.sequence(F.lit(1), steps), start.cast("double"),
                       lambda acc, _: F.col("intercept") + F.col("slope") * acc)


def _se_factor(steps: Column) -> Column:
    """sqrt(1 + slope^2 + ... + slope^(2(h-1)))."""
    return F.sqrt(F.aggregate(F.sequence(F.lit(0), steps - 1), F.lit(0.0),
                              lambda acc, k: acc + F.pow(F.col("slope"), k * 2)))


def forecast(y: DataFrame, model: DataFrame, key: str, horizon: int = 14,
             threshold: float = 0.95) -> DataFrame:
    """Bands for the ``horizon`` days after each series' latest day."""
    last = (y.groupBy(key).agg(F.max(F.struct("day", "y")).alias("l"))
            .select(key, F.col("l.day").alias("last_day"), F.col("l.y").alias("last_y")))
    z = band_z(threshold)
    df = (last.join(model.where(F.col("stderr").isNotNull()), key)
          .withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
          .withColumn("day", F.date_add("last_day", F.col("horizon").cast("int")))
          .withColumn("expected", _iterate(F.col("last_y"), F.col("horizon")))
          .withColumn("se", F.col("stderr") * _se_factor(F.col("horizon"))))
    return df.select(key, "day", F.col("horizon").cast("bigint").alias("horizon"), "expected",
                     (F.col("expected") - F.lit(z) * F.col("se")).alias("lower_bound"),
                     (F.col("expected") + F.lit(z) * F.col("se")).alias("upper_bound"))


def score_withheld(y: DataFrame, model: DataFrame, key: str, cut, end,
                   threshold: float = 0.95) -> DataFrame:
    """Score days in [cut, end] against forecasts from the last day before ``cut``."""
    cut_d, end_d = F.lit(cut).cast("date"), F.lit(end).cast("date")
    anchor = (y.where(F.col("day") < cut_d).groupBy(key)
              .agg(F.max(F.struct("day", "y")).alias("l"))
              .select(key, F.col("l.day").alias("t_day"), F.col("l.y").alias("t_y")))
    held = y.where((F.col("day") >= cut_d) & (F.col("day") <= end_d))
    df = (held.join(anchor, key).join(model.where(F.col("stderr").isNotNull()), key)
          .withColumn("horizon", F.datediff("day", "t_day").cast("bigint"))
          .withColumn("metric", F.col("y"))
          .withColumn("expected", _iterate(F.col("t_y"), F.col("horizon")))
          .withColumn("se", F.col("stderr") * _se_factor(F.col("horizon"))))
    return _scored(df, F.col("metric"), F.col("expected"), F.col("se"), band_z(threshold))
