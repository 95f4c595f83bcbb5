"""Reports over the stored scoring runs (``detector_runs``) and the results
table they build: the merge itself, classification, the anomaly feed and
the overviews alert owners read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import results, series
from vigil.sources.alerts import AlertSet
from vigil.sources.tables import read_table

SHOP_ALERT = "Revenue per shop"

# Settings assumed for the shop alert when the sheet has no row of that name.
SHOP_ALERT_DEFAULT = {"type": "arima", "alert": SHOP_ALERT, "table": "shop_daily",
                      "ml_columns": "revenue", "grouping_columns": "shop_id, channel",
                      "entity_column": "cast(shop_id as string)", "date_column": "day",
                      "population_col": "visits", "min_population": 20, "train_window_days": 90,
                      "retrain_interval_days": 7, "anomaly_threshold": 0.99, "backfill_days": 0,
                      "region": "RU", "granularity": "DAILY", "minimal_divergence": "0.05"}

FEED_COLUMNS = ["alert_name", "date_col", "group_cols", "metric", "direction", "divergence",
                "is_error", "lower_bound", "upper_bound", "anomaly_probability"]


def _runs(spark, base):
    return read_table(spark, base, "detector_runs")


def merged_results(spark: SparkSession, base: str) -> DataFrame:
    return results.merge_runs(_runs(spark, base))


def classified_results(spark: SparkSession, base: str) -> DataFrame:
    alerts = AlertSet(spark, base)
    return results.classify_results(merged_results(spark, base), alerts.scored)


def merge_detector_runs(spark: SparkSession, base: str) -> DataFrame:
    """The results table after replaying every stored scoring run in order."""
    return merged_results(spark, base)


def classify_detector_runs(spark: SparkSession, base: str) -> DataFrame:
    """Direction, divergence, error flag and filter of every stored result."""
    return classified_results(spark, base).select(
        "alert_name", "date_col", "group_cols", "direction", "divergence", "is_error",
        "is_filtered")


def anomaly_feed(spark: SparkSession, base: str) -> DataFrame:
    """Stored results that are anomalous and not suppressed."""
    return results.anomaly_feed(classified_results(spark, base)).select(*FEED_COLUMNS)


def anomaly_counts_by_alert_day(spark: SparkSession, base: str) -> DataFrame:
    """Daily anomaly counts per alert, by direction."""
    return results.feed_counts(anomaly_feed(spark, base))


def latest_anomaly_per_series(spark: SparkSession, base: str) -> DataFrame:
    """The most recent anomaly of every series."""
    return results.latest_per_series(anomaly_feed(spark, base))


def error_points_report(spark: SparkSession, base: str) -> DataFrame:
    """Stored results that the alert's own error check marks as data errors."""
    return (classified_results(spark, base).where(F.col("is_error") == True)
            .select("alert_name", "date_col", "group_cols", "metric", "population", "is_anomaly"))


def restated_points_between_runs(spark: SparkSession, base: str) -> DataFrame:
    """Scored points whose metric changed between runs."""
    return results.restated_points(_runs(spark, base))


def batch_conflicts_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Keys that make a run's batch ambiguous."""
    return results.key_conflicts(_runs(spark, base)).select(
        "run_at", "alert_name", "date_col", "group_cols", "distinct_rows")


def threshold_sensitivity(spark: SparkSession, base: str) -> DataFrame:
    """Per alert, how many stored points other thresholds would flag."""
    return results.threshold_sensitivity(merged_results(spark, base))


def attach_source(spark: SparkSession, base: str, title: str = SHOP_ALERT) -> DataFrame:
    """Stored scores of an alert with the current source figures brought back."""
    alerts = AlertSet(spark, base)
    alert = alerts.by_title(title, SHOP_ALERT_DEFAULT if title == SHOP_ALERT else None)
    src = series.alert_series(alerts.catalog.source(alert.source_table), alert)
    scores = merged_results(spark, base).where(F.col("alert_name") == alert.alert_name)
    joined = scores.select("alert_name", "date_col", "group_cols", "is_anomaly", "lower_bound",
                           "upper_bound", "anomaly_probability").join(
        src, ["date_col", "group_cols"], "inner")
    return joined.select("alert_name", "date_col", "group_cols", "metric", "population",
                         "is_anomaly", "lower_bound", "upper_bound", "anomaly_probability",
                         "shop_id", "zone", "channel", "loaded_at")


def explain_points(spark: SparkSession, base: str, title: str = SHOP_ALERT) -> DataFrame:
    """Alert display name and readable explanation of an alert's stored results."""
    alerts = AlertSet(spark, base)
    alert = alerts.by_title(title, SHOP_ALERT_DEFAULT if title == SHOP_ALERT else None)
    rows = merged_results(spark, base).where(F.col("alert_name") == alert.alert_name)
    return rows.select("alert_name", "date_col", "group_cols", F.lit(alert.alert).alias("alert"),
                       results.explanation(alert.explanation_format, alert.ml_columns)
                       .alias("explanation"))


def anomaly_feed_changes(spark: SparkSession, base: str) -> DataFrame:
    """After each scoring run, the anomalies that entered the feed and those withdrawn."""
    return results.feed_changes(_runs(spark, base), AlertSet(spark, base).scored)


def results_store_compaction(spark: SparkSession, base: str, as_of: str = "2024-07-01 00:00:00",
                             retention_days: int = 14) -> DataFrame:
    """Replaced result and band versions that a retention job may remove; removes nothing."""
    written = results.written_rows(_runs(spark, base)).withColumnRenamed("run_at", "version_at")
    bands = read_table(spark, base, "model_bands").withColumnRenamed("trained_at", "version_at")
    return (results.superseded(written, "result", as_of, retention_days)
            .unionByName(results.superseded(bands, "band", as_of, retention_days)))
