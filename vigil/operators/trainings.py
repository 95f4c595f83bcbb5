"""Comparing the bands that successive trainings of an alert stored.

A training is a value of ``trained_at`` of an alert, whatever name its model had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.stats import band_z
from vigil.functions.timeparts import micros
from vigil.operators.series import finite

DAY_US = 86_400_000_000


def usable_bands(bands: DataFrame) -> DataFrame:
    """One band per training, series and time: the greatest of repeats, without NULL or non-finite ones."""
    band = F.max(F.struct("expected", "stderr")).alias("band")
    return (bands.where(finite(F.col("expected")) & finite(F.col("stderr")))
            .groupBy("alert_name", "trained_at", "group_cols", "date_col").agg(band)
            .select("alert_name", "trained_at", "group_cols", "date_col", "band.*"))


def band_drift(bands: DataFrame) -> DataFrame:
    """Per alert and series, how far the newest training's bands lie from the previous one's on common days."""
    newest_first = Window.partitionBy("alert_name").orderBy(F.desc("trained_at"))
    trainings = (bands.select("alert_name", "trained_at").distinct().withColumn("age", F.row_number().over(newest_first))
                 .where(F.col("age") <= 2).groupBy("alert_name")
                 .agg(F.max("trained_at").alias("newest"), F.min("trained_at").alias("previous"))
                 .where(F.col("newest") > F.col("previous")))
    old = F.col("trained_at") == F.col("previous")

    def best(of_old: bool) -> Column:
        return F.max(F.when(old if of_old else ~old, F.struct("expected", "stderr"))).alias("old" if of_old else "new")

    days = (usable_bands(bands).join(trainings, "alert_name")
            .where(F.col("trained_at").isin(F.col("newest"), F.col("previous")))
            .groupBy("alert_name", "group_cols", "newest", "previous", "date_col").agg(best(False), best(True))
            .where(F.col("new").isNotNull() & F.col("old").isNotNull()))
    shift = F.col("new.expected") - F.col("old.expected")
    return (days.groupBy("alert_name", "group_cols", F.col("newest").alias("trained_at"),
                         F.col("previous").alias("previous_trained_at"))
            .agg(F.count("*").alias("days"), F.avg(shift).alias("mean_shift"), F.max(F.abs(shift)).alias("max_shift"),
                 F.try_divide(F.avg("new.stderr"), F.avg("old.stderr")).alias("width_ratio")))


def accuracy_by_age(bands: DataFrame, results: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Per alert and age of the model in whole days, how its forecasts compare with the stored results."""
    actual = results.where(finite(F.col("metric"))).select("alert_name", "group_cols", "date_col", "metric")
    forecasts = usable_bands(bands.where(~F.col("in_sample"))).join(actual, ["alert_name", "group_cols", "date_col"])
    miss = F.col("metric") - F.col("expected")
    age = F.floor((micros(F.col("date_col")) - micros(F.col("trained_at"))) / F.lit(DAY_US)).cast("long")
    return (forecasts.groupBy("alert_name", age.alias("age_days"))
            .agg(F.count("*").alias("points"), F.avg(miss).alias("bias"), F.avg(F.abs(miss)).alias("mean_error"),
                 F.try_divide(F.sum(F.abs(miss)), F.sum(F.abs("metric"))).alias("relative_error"),
                 F.avg((F.abs(miss) <= round(band_z(threshold), 6) * F.col("stderr")).cast("double")).alias("coverage")))
