"""Scoring operators: stored bands to classified, explained result rows.

A model's band table holds, per series and time, the expected value and its
standard error - for the training points (``in_sample``) and for the
forecast horizon.  Scoring is then relational:

* ``detect_in_sample`` scores the training points themselves;
* ``detect_new`` joins current points to the forecast rows without
  refitting (unknown series and times beyond the horizon stay unscored);
* ``combine_detections`` keeps the scored rows of both;
* ``attach_source`` brings back the current metric and source columns and
  drops points that left the series;
* ``with_direction``, ``with_divergence``, ``flag_errors``, ``flag_filtered``
  and ``explain`` classify and describe every point.

All are DataFrame-to-DataFrame column arithmetic and equi-joins on
(group_cols, date_col).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from vigil.functions import classify
from vigil.functions.stats import band_columns, band_z
from vigil.operators import results as res_ops

KEY = ["group_cols", "date_col"]
SCORE_COLUMNS = ["date_col", "metric", "group_cols", "is_anomaly", "lower_bound", "upper_bound",
                 "anomaly_probability"]


def _bands_scored(df: DataFrame, threshold: float | None) -> DataFrame:
    bc = band_columns(F.col("metric"), F.col("expected"), F.col("stderr"), band_z(threshold))
    return (df.withColumn("lower_bound", bc["lower_bound"])
            .withColumn("upper_bound", bc["upper_bound"])
            .withColumn("is_anomaly", bc["is_anomaly"])
            .withColumn("anomaly_probability", bc["anomaly_probability"]))


def detect_in_sample(bands: DataFrame, threshold: float | None) -> DataFrame:
    """Training points scored against their own one-step bands."""
    return _bands_scored(bands.where(F.col("in_sample")), threshold).select(*SCORE_COLUMNS)


def detect_new(bands: DataFrame, points: DataFrame, threshold: float | None) -> DataFrame:
    """Current points scored against stored forecasts; no band row, no score."""
    fc = bands.where(~F.col("in_sample")).select(*KEY, "expected", "stderr")
    joined = points.select(*KEY, "metric").join(fc, KEY, "left")
    return _bands_scored(joined, threshold).select(*SCORE_COLUMNS)


def band_coverage(bands: DataFrame, threshold: float | None) -> DataFrame:
    """Per series, how many training points fall outside their band, and the promised share."""
    promised = 1.0 - (0.95 if threshold is None else threshold)
    return (detect_in_sample(bands, threshold).groupBy("group_cols")
            .agg(F.count(F.lit(1)).alias("points"), F.count_if("is_anomaly").alias("outside"))
            .withColumn("outside_share", F.col("outside") / F.col("points"))
            .withColumn("expected_share", F.lit(promised)))


def combine_detections(in_sample: DataFrame, new: DataFrame) -> DataFrame:
    """Both detections, unscored rows dropped."""
    return (in_sample.select(*SCORE_COLUMNS).unionByName(new.select(*SCORE_COLUMNS))
            .where(F.col("is_anomaly").isNotNull()))


def attach_source(detections: DataFrame, series: DataFrame) -> DataFrame:
    """Current metric and source columns for each detection (inner join)."""
    scores = detections.select(*KEY, "is_anomaly", "lower_bound", "upper_bound",
                               "anomaly_probability")
    return scores.join(series, KEY, "inner")


def with_direction(scored: DataFrame) -> DataFrame:
    return scored.withColumn("direction", classify.direction(
        F.col("metric"), F.col("lower_bound"), F.col("upper_bound")))


def with_divergence(scored: DataFrame) -> DataFrame:
    return scored.withColumn("divergence", classify.divergence(
        F.col("metric"), F.col("lower_bound"), F.col("upper_bound"), F.col("direction")))


def flag_errors(scored: DataFrame, error_check: str | None) -> DataFrame:
    """``is_error`` from the alert's predicate; never NULL.

    An invalid predicate raises at planning time, so the alert fails and is
    logged instead of silently passing.
    """
    if not error_check or not error_check.strip():
        return scored.withColumn("is_error", F.lit(False))
    scored.select(F.expr(error_check))
    return classify.with_error_flag(scored, F.expr(error_check))


def flag_filtered(scored: DataFrame, minimal_divergence: float | None) -> DataFrame:
    return scored.withColumn("is_filtered", classify.is_filtered(F.col("divergence"),
                                                                 minimal_divergence))


def entity(scored: DataFrame, alert) -> Column:
    """The alert's entity of each row; NULL if the rows lack its column."""
    if alert.entity_column:
        try:
            scored.select(F.expr(alert.entity_column))
            return F.expr(alert.entity_column).cast("string")
        except AnalysisException:
            pass
    return F.lit(None).cast("string")


def explain(scored: DataFrame, alert) -> DataFrame:
    """Alert identity, ``entity`` and the readable ``explanation``."""
    return (scored.withColumn("entity", entity(scored, alert))
            .withColumn("explanation", res_ops.explanation(alert.explanation_format,
                                                           alert.ml_columns))
            .withColumn("alert_name", F.lit(alert.alert_name))
            .withColumn("alert", F.lit(alert.alert)))


def classify_points(scored: DataFrame, alert) -> DataFrame:
    """Direction, error flag (before divergence, as the check cannot see it),
    divergence, filter and explanation."""
    out = with_direction(scored)
    out = flag_errors(out, alert.error_check)
    out = with_divergence(out)
    out = flag_filtered(out, alert.minimal_divergence)
    return explain(out, alert)


def classify_alerts(scored: DataFrame, alerts: list) -> DataFrame:
    """``classify_points`` for the points of several alerts, told apart by ``alert_name``, in one pass."""
    for alert in alerts:
        # An alert whose own texts can't be analysed fails here, before any work.
        classify_points(scored, alert)
    of_each = F.coalesce(*[F.when(F.col("alert_name") == a.alert_name, entity(scored, a)) for a in alerts])
    return res_ops.explain_results(res_ops.classify_results(scored.withColumn("_entity", of_each), alerts),
                                   alerts).withColumn("entity", F.col("_entity")).drop("_entity")
