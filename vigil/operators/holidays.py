"""Regional holidays: which training days they hit and how much they move
each series.

The calendar is a small lookup table (one row per region, day and
holiday).  A holiday's effect on a series is the average difference between
its value on the holiday and a local baseline: the mean of the non-holiday
days within a week on either side.  The baseline window is generated as 15
day offsets per occurrence and equi-joined on (series, day), so no range
join or cartesian product is needed.  Effects seen fewer than
``min_occurrences`` times are not applied, or a single real anomaly on a
holiday would be absorbed as an effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASELINE_DAYS = 7


def region_calendar(calendar: DataFrame, region: str) -> DataFrame:
    """Distinct (day, holiday) of one region; codes are trimmed and upper-cased."""
    return (calendar.where((F.upper(F.trim(F.col("region"))) == F.lit(region.strip().upper()))
                           & F.col("holiday").isNotNull())
            .select("day", "holiday").distinct())


def holiday_days(train: DataFrame, calendar: DataFrame, region: str) -> DataFrame:
    """Distinct (group_cols, day, holiday) of training points on holidays."""
    days = train.where(F.col("date_col").isNotNull()).select(
        "group_cols", F.to_date("date_col").alias("day")).distinct()
    return days.join(region_calendar(calendar, region), "day").select("group_cols", "day", "holiday")


def holiday_effects(train: DataFrame, calendar: DataFrame, region: str,
                    min_occurrences: int = 2) -> DataFrame:
    """Per series and holiday: occurrences, additive and relative effect.

    ``applied`` is true when the holiday was seen at least
    ``min_occurrences`` times with a baseline.
    """
    cal = region_calendar(calendar, region)
    daily = (train.where(F.col("date_col").isNotNull() & F.col("metric").isNotNull()
                         & ~F.isnan("metric"))
             .groupBy("group_cols", F.to_date("date_col").alias("day"))
             .agg(F.avg("metric").alias("value")))
    on_holiday = daily.join(cal, "day")
    holiday_set = cal.select("day").distinct().withColumn("is_holiday", F.lit(True))
    plain = (daily.join(holiday_set, "day", "left")
             .where(F.col("is_holiday").isNull()).drop("is_holiday"))
    offsets = F.explode(F.sequence(F.lit(-BASELINE_DAYS), F.lit(BASELINE_DAYS))).alias("offset")
    around = (on_holiday.select("group_cols", "holiday", F.col("day").alias("h_day"),
                                F.col("value").alias("h_value"), offsets)
              .withColumn("day", F.date_add("h_day", F.col("offset"))))
    baseline = (around.join(plain, ["group_cols", "day"])
                .groupBy("group_cols", "holiday", "h_day", "h_value")
                .agg(F.avg("value").alias("baseline")))
    return (baseline.groupBy("group_cols", "holiday")
            .agg(F.count("h_day").alias("occurrences"),
                 F.avg(F.col("h_value") - F.col("baseline")).alias("effect"),
                 F.avg(F.try_divide(F.col("h_value"), F.col("baseline")) - 1)
                 .alias("relative_effect"))
            .withColumn("applied", F.col("occurrences") >= min_occurrences)
            .select(F.lit(region).alias("region"), "group_cols", "holiday", "occurrences",
                    "effect", "relative_effect", "applied"))


# Granularities whose steps are days or shorter; holiday effects apply there.
DAY_LEVEL = {"DAILY", "HOURLY"}


def day_effects(effects: DataFrame, calendar: DataFrame, region: str) -> DataFrame:
    """(group_cols, day, effect) for every calendar day of an applied holiday,
    past and future, so forecasts get the effect added back too."""
    cal = region_calendar(calendar, region)
    return (effects.where(F.col("applied")).select("group_cols", "holiday", "effect")
            .join(cal, "holiday")
            .groupBy("group_cols", "day").agg(F.sum("effect").alias("effect")))


def remove_effects(grid: DataFrame, effects_by_day: DataFrame) -> DataFrame:
    """Grid values with the holiday effect of their day subtracted."""
    return (grid.withColumn("day", F.to_date("date_col"))
            .join(effects_by_day, ["group_cols", "day"], "left")
            .withColumn("metric", F.col("metric") - F.coalesce(F.col("effect"), F.lit(0.0)))
            .drop("day", "effect"))


def restore_effects(bands: DataFrame, effects_by_day: DataFrame) -> DataFrame:
    """Band rows with the holiday effect of their day added back."""
    eff = F.coalesce(F.col("effect"), F.lit(0.0))
    return (bands.withColumn("day", F.to_date("date_col"))
            .join(effects_by_day, ["group_cols", "day"], "left")
            .withColumn("expected", F.col("expected") + eff)
            .withColumn("metric", F.col("metric") + eff)
            .drop("day", "effect"))
