"""Reports on alert series at their time steps: frequencies, gaps, lasting changes, past alarms and model checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.operators import backtest, model_checks, shifts, steps
from vigil.plans.series_reports import REPORT_AS_OF, all_alert_series
from vigil.session import materialize
from vigil.sources.alerts import AlertSet
from vigil.sources.tables import read_table

SERIES = ["alert_name", "group_cols"]


def _at_known_frequency(rows: DataFrame, alerts: AlertSet) -> DataFrame:
    """``rows`` with the detected frequency where an alert asks for that."""
    automatic = [a.alert_name for a in alerts.runnable if a.granularity == steps.AUTO]
    if not automatic:
        return rows
    current = all_alert_series(alerts).where(F.col("alert_name").isin(automatic))
    found = {r.alert_name: r.detected for r in steps.typical_gaps(current).collect()}
    detected = F.coalesce(*[F.when(F.col("alert_name") == name, F.lit(found.get(name, "DAILY"))) for name in automatic])
    return rows.withColumn("granularity", F.coalesce(detected, "granularity"))


def alert_steps(alerts: AlertSet, whole_history: bool = False) -> DataFrame:
    """``step_means`` of every runnable alert, over its current window or its source's whole history."""
    rows = all_alert_series(alerts, whole_history=whole_history)
    return steps.step_means(_at_known_frequency(rows, alerts), *SERIES)


def scoring_steps_all_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The points that scoring compares with the bands: one mean per series and step."""
    return alert_steps(AlertSet(spark, base)).select(*SERIES, "date_col", "metric", "points")


def alert_frequency_check(spark: SparkSession, base: str) -> DataFrame:
    """The frequency at which each alert's rows arrive, against the declared one."""
    alerts = AlertSet(spark, base)
    declared = spark.createDataFrame([(a.alert_name, a.granularity) for a in alerts.runnable],
                                     "alert_name string, declared string")
    detected = F.coalesce("detected", F.lit("DAILY"))
    return (declared.join(steps.typical_gaps(all_alert_series(alerts)), "alert_name", "left")
            .select("alert_name", "declared", detected.alias("detected"), "typical_gap_seconds", "typical_share",
                    ((F.col("declared") == steps.AUTO) | (F.col("declared") == detected)).alias("matches")))


def backtest_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The alarms each alert would have raised over the whole history of its source."""
    alerts = AlertSet(spark, base)
    return backtest.replay(alert_steps(alerts, whole_history=True).transform(materialize), alerts.runnable)


def missing_data_report(spark: SparkSession, base: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Series with missing steps: absent rows never raise an anomaly.

    A step is due when the next one has begun by ``as_of``.
    """
    alerts = AlertSet(spark, base)
    rows = _at_known_frequency(all_alert_series(alerts), alerts).transform(materialize)
    now, number = F.lit(as_of).cast("timestamp_ntz"), F.col("step")
    series = (rows.groupBy(*SERIES, "granularity").agg(F.min("date_col").alias("start"))
              .withColumn("due_steps", F.greatest(F.lit(0), steps.step_number(now, F.col("start"), F.col("granularity"))))
              .where(F.col("due_steps") > 0))
    present = steps.step_means(rows, *SERIES).select(*SERIES, "step", "date_col")
    before = F.lag("step", 1, -1).over(Window.partitionBy(*SERIES).orderBy("step"))
    due = (present.join(series, SERIES).where(number < F.col("due_steps")).withColumn("gap", number - before - 1)
           .groupBy(*SERIES).agg(F.count("*").alias("present"), F.max("gap").alias("inner_gap"),
                                 F.max("step").alias("last_step"), F.max("date_col").alias("last_present")))
    silent = F.col("due_steps") - 1 - F.coalesce("last_step", F.lit(-1))
    return (series.join(due, SERIES, "left")
            .select(*SERIES, "due_steps", (F.col("due_steps") - F.coalesce("present", F.lit(0))).alias("missing_steps"),
                    F.greatest(F.coalesce("inner_gap", F.lit(0)), silent).alias("longest_gap"), silent.alias("silent_steps"),
                    "last_present")
            .where(F.col("missing_steps") > 0))


def series_level_shifts(spark: SparkSession, base: str) -> DataFrame:
    """The strongest lasting change of level in every alert series."""
    return shifts.strongest_shift(alert_steps(AlertSet(spark, base)), SERIES)


def holiday_band_coverage(spark: SparkSession, base: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """How well each series stays in its band when the model knows its region's holidays, and when not."""
    alerts = AlertSet(spark, base)
    rows = _at_known_frequency(all_alert_series(alerts), alerts)
    withheld = F.coalesce(*[F.when(F.col("alert_name") == a.alert_name, F.lit(int(a.backfill_days or 0))) for a in alerts.runnable])
    train = rows.where(F.col("date_col") < F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(withheld))
    points = steps.step_means(train, *SERIES).transform(materialize)
    return model_checks.holiday_coverage(points, read_table(spark, base, "holiday_calendar"), alerts.runnable)


def automatic_model_skill(spark: SparkSession, base: str) -> DataFrame:
    """Where the automatic model forecasts better than repeating the last value."""
    alerts = AlertSet(spark, base)
    return model_checks.forecast_skill(alert_steps(alerts).transform(materialize),
                                       read_table(spark, base, "holiday_calendar"), alerts.runnable)
