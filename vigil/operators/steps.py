"""The time steps of a series: from its first time on, at a declared or detected frequency.

Step 0 starts at the earliest time of a series.  Steps of minutes to weeks have
a fixed length.  Step k of a monthly, quarterly or yearly series starts k, 3k
or 12k calendar months after step 0, on the month's last day where its day of
month is missing; counted from the start, a series that begins on the 31st
stays at month ends.  Training, forecasts and scoring all use these steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.timeparts import from_micros, micros
from vigil.operators.series import finite

AUTO = "AUTO_FREQUENCY"
# Length of each step in microseconds, or in calendar months.
MICROS = {"PER_MINUTE": 60_000_000, "HOURLY": 3_600_000_000, "DAILY": 86_400_000_000,
          "WEEKLY": 7 * 86_400_000_000}
MONTHS = {"MONTHLY": 1, "QUARTERLY": 3, "YEARLY": 12}
# A series' typical gap means the last of these frequencies that starts at or below it, in seconds.
TYPICAL = [("PER_MINUTE", 0), ("HOURLY", 3_600), ("DAILY", 86_400), ("WEEKLY", 7 * 86_400),
           ("MONTHLY", 28 * 86_400), ("QUARTERLY", 90 * 86_400), ("YEARLY", 365 * 86_400)]


def _length(lengths: dict[str, int], granularity: str | Column) -> Column:
    """The step length of a granularity, NULL where it has none of this kind."""
    if isinstance(granularity, str):
        return F.lit(lengths.get(granularity)).cast("long")
    return F.try_element_at(F.create_map(*(F.lit(x) for pair in lengths.items() for x in pair)),
                            granularity).cast("long")


def step_start(start: Column, number: Column, granularity: str | Column) -> Column:
    """When step ``number`` of a series begins; NULL for an unknown granularity."""
    months = start + F.make_ym_interval(F.lit(0), (number * _length(MONTHS, granularity)).cast("int"))
    return F.coalesce(months, from_micros(micros(start) + number * _length(MICROS, granularity)))


def step_number(time: Column, start: Column, granularity: str | Column) -> Column:
    """The step under way at ``time``; NULL for an unknown granularity."""
    apart = (F.year(time) - F.year(start)) * 12 + F.month(time) - F.month(start)
    nearest = F.floor(apart / _length(MONTHS, granularity)).cast("long")
    months = nearest - (step_start(start, nearest, granularity) > time).cast("long")
    fixed = F.floor((micros(time) - micros(start)) / _length(MICROS, granularity)).cast("long")
    return F.coalesce(months, fixed)


def step_means(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per series and step with a finite metric.

    ``rows`` has ``date_col``, ``metric`` and ``granularity``; a series is a
    value of ``keys``.  The result adds ``start`` (of the series) and ``step``
    (its number); ``date_col`` is the step's start, ``metric`` the mean of its
    finite metrics and ``points`` their number.
    """
    value = F.when(finite(F.col("metric")), F.col("metric"))
    # Summed per time first, which combines before the shuffle.
    times = (rows.where(F.col("date_col").isNotNull()).groupBy(*keys, "granularity", "date_col")
             .agg(F.sum(value).alias("total"), F.count(value).alias("n")))
    granularity = F.col("granularity")
    return (times.withColumn("start", F.min("date_col").over(Window.partitionBy(*keys)))
            .withColumn("step", step_number(F.col("date_col"), F.col("start"), granularity))
            .where(F.col("step").isNotNull())
            .groupBy(*keys, "granularity", "start", "step")
            .agg(F.try_divide(F.sum("total"), F.sum("n")).alias("metric"), F.sum("n").alias("points"))
            .where(F.col("points") > 0)
            .withColumn("date_col", step_start(F.col("start"), F.col("step"), granularity)))


def typical_gaps(rows: DataFrame) -> DataFrame:
    """Per alert with two times in a series: its most frequent gap, that gap's share, and the frequency it means.

    Gaps lie between neighbouring distinct times of a series, in whole seconds;
    those of all series of an alert count together.
    """
    times = rows.select("alert_name", "group_cols", "date_col").where(F.col("date_col").isNotNull()).distinct()
    before = F.lag("date_col").over(Window.partitionBy("alert_name", "group_cols").orderBy("date_col"))
    gap = F.floor((micros(F.col("date_col")) - micros(before)) / F.lit(1_000_000)).cast("long")
    counts = (times.select("alert_name", gap.alias("gap")).where(F.col("gap").isNotNull())
              .groupBy("alert_name", "gap").agg(F.count("*").alias("n")))
    best = F.max(F.struct("n", (-F.col("gap")).alias("order"))).alias("best")
    found = counts.groupBy("alert_name").agg(best, F.sum("n").alias("gaps")).select(
        "alert_name", (-F.col("best.order")).alias("typical_gap_seconds"),
        (F.col("best.n") / F.col("gaps")).alias("typical_share"))
    return found.withColumn("detected", frequency_of(F.col("typical_gap_seconds")))


def frequency_of(gap: Column) -> Column:
    """The frequency a typical gap means; daily when there is none."""
    named = F.lit(None).cast("string")
    for name, least in TYPICAL:
        named = F.when(gap >= least, F.lit(name)).otherwise(named)
    return F.coalesce(named, F.lit("DAILY"))
