"""What has to be scored again: results whose model was refit, points that are new or were reloaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.stats import DEFAULT_THRESHOLD, anomaly_probability, band_z
from vigil.operators.results import RESULT_KEY, classify_results
from vigil.operators.series import finite
from vigil.operators.trainings import usable_bands


def newest_bands(bands: DataFrame) -> DataFrame:
    """The usable bands of each alert's newest training, one per series and time."""
    newest = bands.groupBy("alert_name").agg(F.max("trained_at").alias("trained_at"))
    return usable_bands(bands.where(F.col("stderr") >= 0).join(newest, ["alert_name", "trained_at"])).drop("trained_at")


def in_feed() -> Column:
    """Whether a classified row is in the anomaly feed."""
    return F.coalesce(F.col("is_anomaly") & ~F.col("is_filtered"), F.lit(False))


def rescore(results: DataFrame, bands: DataFrame, alerts: list) -> DataFrame:
    """Score stored results with the bands of their alert's newest training.

    Results of other alerts, without a finite metric or without a band are left
    out.  ``change`` says whether a row enters ('raised') or leaves ('cleared')
    the anomaly feed.  A threshold that isn't between 0 and 1 counts as 0.95.
    """
    limits = [(a.alert_name, a.anomaly_threshold if 0 < (a.anomaly_threshold or 0) < 1 else DEFAULT_THRESHOLD)
              for a in alerts]
    settings = bands.sparkSession.createDataFrame([(name, t, band_z(t)) for name, t in limits],
                                                  "alert_name string, threshold double, z double")
    before = (classify_results(results.where(finite(F.col("metric"))), alerts)
              .withColumn("was_shown", in_feed()).drop("direction", "divergence", "is_error", "is_filtered"))
    found = before.join(settings, "alert_name").join(newest_bands(bands), RESULT_KEY)
    half_width = F.col("z") * F.col("stderr")
    scored = (found.withColumns({
        "lower_bound": F.col("expected") - half_width, "upper_bound": F.col("expected") + half_width,
        "anomaly_probability": anomaly_probability(F.col("metric"), F.col("expected"), F.col("stderr"))})
        .withColumn("is_anomaly", F.col("anomaly_probability") > F.col("threshold"))
        .drop("threshold", "z", "expected", "stderr"))
    change = (F.when(in_feed() & ~F.col("was_shown"), F.lit("raised"))
              .when(~in_feed() & F.col("was_shown"), F.lit("cleared")).otherwise(F.lit("none")))
    return classify_results(scored, alerts).withColumn("change", change).drop("was_shown")


def backlog(rows: DataFrame, results: DataFrame, trained: DataFrame) -> DataFrame:
    """Points that the next scoring run must score, with the first ``reason`` that applies.

    'new': never scored; 'untracked': the source doesn't say when its rows were
    loaded; 'reloaded' and 'refit': the rows or the model are newer than the
    last scoring run.  ``rows`` are canonical rows with ``loaded_at`` and
    ``tracked``, ``trained`` has the last training of each alert.
    """
    points = (rows.where(finite(F.col("metric"))).groupBy(*RESULT_KEY)
              .agg(F.max("loaded_at").alias("loaded_at"), F.max("tracked").alias("tracked")))
    last_run = results.select(*RESULT_KEY, "last_run_at")
    reason = (F.when(F.col("last_run_at").isNull(), F.lit("new"))
              .when(~F.col("tracked"), F.lit("untracked"))
              .when(F.col("loaded_at") > F.col("last_run_at"), F.lit("reloaded"))
              .when(F.col("last_trained") > F.col("last_run_at"), F.lit("refit")))
    return (points.join(last_run, RESULT_KEY, "left").join(trained, "alert_name", "left")
            .withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("alert_name", "group_cols", "date_col", "reason", "loaded_at", "last_run_at"))
