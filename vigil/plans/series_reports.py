"""Reports on the canonical series that alerts train and score on.

Alerts are looked up in the folder's alert sheet by their display name, so
the reports follow edits to the sheet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators import grid, holidays, rescoring, series, upkeep
from vigil.operators.results import merge_runs
from vigil.sources.alerts import AlertSet, by_source
from vigil.sources.tables import read_table

REPORT_AS_OF = "2024-07-01 00:00:00"
ZONE_CHANNEL_ALERT = "Revenue by zone and channel"
WEEKLY_ZONE_ALERT = "Revenue weekly by zone"
HOURLY_ZONE_ALERT = "Hourly line revenue by zone"

# Settings the packaged reports assume for their alerts when the sheet has no
# row with that display name.
REPORT_ALERTS = {
    ZONE_CHANNEL_ALERT: {"type": "arima", "alert": ZONE_CHANNEL_ALERT, "table": "shop_daily",
                         "ml_columns": "revenue, orders", "grouping_columns": "zone; channel",
                         "entity_column": "zone", "date_column": "day", "population_col": "visits",
                         "min_population": 50, "train_window_days": 120,
                         "retrain_interval_days": 7, "anomaly_threshold": 0.95,
                         "backfill_days": 1, "error_check": "metric < 0",
                         "minimal_divergence": "0.1"},
    WEEKLY_ZONE_ALERT: {"type": "arima", "alert": WEEKLY_ZONE_ALERT, "table": "shop_daily",
                        "ml_columns": "revenue", "grouping_columns": "zone",
                        "entity_column": "zone", "date_column": "day", "population_col": "visits",
                        "min_population": 500, "train_window_days": 364,
                        "retrain_interval_days": 28, "anomaly_threshold": 0.95,
                        "backfill_days": 7, "region": "US", "granularity": "WEEKLY",
                        "minimal_divergence": "0.1"},
    HOURLY_ZONE_ALERT: {"type": "arima", "alert": HOURLY_ZONE_ALERT,
                        "table": "(select date_trunc('HOUR', ts) as hr, zone, sum(amount) as "
                                 "revenue, count(distinct order_id) as buyers from order_lines "
                                 "group by 1, 2)",
                        "ml_columns": "revenue", "grouping_columns": "zone",
                        "entity_column": "zone", "date_column": "hr", "population_col": "buyers",
                        "min_population": 5, "train_window_days": 21,
                        "retrain_interval_days": 1, "anomaly_threshold": 0.99,
                        "backfill_days": 0, "granularity": "HOURLY"},
}

CANONICAL_SCHEMA = T.StructType([
    T.StructField("alert_name", T.StringType()),
    T.StructField("date_col", T.TimestampNTZType()),
    T.StructField("metric", T.DoubleType()),
    T.StructField("group_cols", T.StringType()),
    T.StructField("population", T.DoubleType()),
    T.StructField("granularity", T.StringType()),
])
LOADS_SCHEMA = T.StructType([T.StructField("tracked", T.BooleanType()), T.StructField("loaded_at", T.TimestampNTZType())])


def _alert_series(spark, base, title, apply_population=True):
    alerts = AlertSet(spark, base)
    alert = alerts.by_title(title, REPORT_ALERTS.get(title))
    return alert, series.alert_series(alerts.catalog.source(alert.source_table), alert,
                                      apply_population)


def _training(spark, base, title, as_of=REPORT_AS_OF):
    alert, rows = _alert_series(spark, base, title)
    return alert, series.training_set(rows, alert.backfill_days, as_of)


def canonical_series(spark: SparkSession, base: str, title: str = ZONE_CHANNEL_ALERT) -> DataFrame:
    """Canonical rows of one alert: time, metric, key, population, then source columns."""
    return _alert_series(spark, base, title)[1]


def all_alert_series(alerts: AlertSet, apply_population: bool = True, whole_history: bool = False,
                     with_loads: bool = False) -> DataFrame:
    """Canonical rows of every runnable alert, tagged with ``alert_name`` and ``granularity``.

    Each source is scanned for all its alerts together.
    """
    parts = [series.rows_of_alerts(alerts.catalog.source(table), users, apply_population, whole_history, with_loads)
             for table, users in by_source(alerts.runnable).items()]
    schema = T.StructType(CANONICAL_SCHEMA.fields + (LOADS_SCHEMA.fields if with_loads else []))
    return reduce(DataFrame.unionByName, parts) if parts else alerts.spark.createDataFrame([], schema)


def canonical_series_all_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Canonical rows of every runnable alert, as training and scoring read them."""
    return all_alert_series(AlertSet(spark, base)).drop("granularity")


def rescoring_backlog(spark: SparkSession, base: str) -> DataFrame:
    """The points that the next scoring run must score: new, reloaded, or with a refit model."""
    alerts = AlertSet(spark, base)
    trained = upkeep.alerts_last_trained(alerts.runnable_frame(), read_table(spark, base, "model_catalog"),
                                         read_table(spark, base, "op_log"))
    results = merge_runs(read_table(spark, base, "detector_runs"))
    return rescoring.backlog(all_alert_series(alerts, with_loads=True), results, trained)


def training_points(spark: SparkSession, base: str, title: str = ZONE_CHANNEL_ALERT,
                    as_of: str = REPORT_AS_OF) -> DataFrame:
    """The points a model of the alert trains on (latest backfill days withheld)."""
    return _training(spark, base, title, as_of)[1]


def series_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Per runnable alert: series, points, empty metrics and time span."""
    rows = all_alert_series(AlertSet(spark, base))
    empty = F.col("metric").isNull() | F.isnan("metric")
    return rows.groupBy("alert_name").agg(
        F.count_distinct("group_cols").alias("series"),
        F.count(F.lit(1)).alias("points"),
        F.count(F.when(empty, 1)).alias("null_metrics"),
        F.min("date_col").alias("first_date"),
        F.max("date_col").alias("last_date"))


def population_filter_report(spark: SparkSession, base: str) -> DataFrame:
    """How many windowed rows each alert's population floor removes."""
    alerts = AlertSet(spark, base)
    parts = []
    for alert in alerts.runnable:
        if alert.population_col is None or alert.min_population is None:
            continue
        rows = series.alert_series(alerts.catalog.source(alert.source_table), alert, False)
        floor = F.lit(float(alert.min_population))
        parts.append(rows.agg(
            F.count(F.lit(1)).alias("windowed"),
            F.count(F.when(F.col("population").isNull(), 1)).alias("null_population"),
            F.count(F.when(F.col("population") < floor, 1)).alias("below_floor"))
            .select(F.lit(alert.alert_name).alias("alert_name"), "windowed", "null_population",
                    "below_floor",
                    (F.col("windowed") - F.col("null_population") - F.col("below_floor"))
                    .alias("kept")))
    schema = "alert_name string, windowed bigint, null_population bigint, below_floor bigint, kept bigint"
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, parts)


def regularize_series(spark: SparkSession, base: str, title: str = ZONE_CHANNEL_ALERT,
                      as_of: str = REPORT_AS_OF) -> DataFrame:
    """Training series of the alert on its grid, gaps interpolated."""
    alert, train = _training(spark, base, title, as_of)
    return grid.regularize(train, alert.granularity)


def weekly_zone_revenue_grid(spark: SparkSession, base: str) -> DataFrame:
    """Training series of the weekly zone alert on a seven-day grid."""
    return regularize_series(spark, base, WEEKLY_ZONE_ALERT)


def hourly_zone_revenue_grid(spark: SparkSession, base: str) -> DataFrame:
    """Training series of the hourly zone alert on an hourly grid."""
    return regularize_series(spark, base, HOURLY_ZONE_ALERT)


def holiday_training_days(spark: SparkSession, base: str, title: str = ZONE_CHANNEL_ALERT,
                          as_of: str = REPORT_AS_OF) -> DataFrame:
    """Training days of the alert that fall on holidays of its region."""
    alert, train = _training(spark, base, title, as_of)
    return holidays.holiday_days(train, read_table(spark, base, "holiday_calendar"), alert.region)


def holiday_effects(spark: SparkSession, base: str, title: str = ZONE_CHANNEL_ALERT,
                    as_of: str = REPORT_AS_OF) -> DataFrame:
    """Effect of each regional holiday on each training series of the alert."""
    alert, train = _training(spark, base, title, as_of)
    return holidays.holiday_effects(train, read_table(spark, base, "holiday_calendar"),
                                    alert.region)
