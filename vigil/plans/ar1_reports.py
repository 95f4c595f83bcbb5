"""Zone revenue with the fixed first-order model: fit, in-sample scoring,
forecast bands, withheld-week scoring and the resulting anomaly feed.

The series is each zone's daily revenue from the order lines (each line
once, exact two-decimal sums); the model is trained with ``BACKFILL_DAYS``
latest days withheld when scoring new points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import classify
from vigil.operators import ar1, drivers, lines, rollup, series
from vigil.plans import source_reports
from vigil.session import materialize, shared_root
from vigil.sources.config import Alert
from vigil.sources.tables import Catalog, read_table

REPORT_DAY = "2024-07-01"
BACKFILL_DAYS = 7
THRESHOLD = 0.95
MIN_DIVERGENCE = 0.1
KEY = "zone"


def zone_series(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue per zone, computed once: the fit, the pairs and the
    scoring all read it, so it is checkpointed (one row per zone and day)
    instead of re-deduplicating the order lines for every branch."""
    shared_root(spark)
    return lines.zone_daily_revenue(read_table(spark, base, "order_lines")).transform(materialize)


def _cut():
    return F.date_sub(F.lit(REPORT_DAY).cast("date"), BACKFILL_DAYS)


def fit_ar1_models(spark: SparkSession, base: str) -> DataFrame:
    """Per zone: pairs, intercept, slope and residual standard error."""
    return ar1.fit(ar1.pairs(zone_series(spark, base), KEY), KEY)


def ar1_in_sample_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Every training day of each zone scored against its one-step band."""
    y = zone_series(spark, base)
    p = ar1.pairs(y, KEY)
    return ar1.in_sample(p, ar1.fit(p, KEY), KEY, THRESHOLD).select(
        KEY, "day", "metric", "expected", "lower_bound", "upper_bound", "is_anomaly",
        "anomaly_probability", "direction")


def ar1_forecast_bands(spark: SparkSession, base: str, horizon: int = 14) -> DataFrame:
    """Two-week forecast bands per zone from its latest day."""
    y = zone_series(spark, base)
    return ar1.forecast(y, ar1.fit(ar1.pairs(y, KEY), KEY), KEY, horizon, THRESHOLD)


def _withheld_model(y: DataFrame):
    p = ar1.pairs(y, KEY).where(F.col("day") < _cut())
    return p, ar1.fit(p, KEY)


def ar1_score_withheld_days(spark: SparkSession, base: str) -> DataFrame:
    """The withheld latest week scored against a model trained without it."""
    y = zone_series(spark, base)
    _, model = _withheld_model(y)
    end = F.date_sub(F.lit(REPORT_DAY).cast("date"), 1)
    return ar1.score_withheld(y, model, KEY, _cut(), end, THRESHOLD).select(
        KEY, "day", "horizon", "metric", "expected", "lower_bound", "upper_bound", "is_anomaly",
        "anomaly_probability", "direction")


def zone_revenue_anomaly_feed(spark: SparkSession, base: str) -> DataFrame:
    """Train without the last week, score training and withheld days, keep anomalies."""
    y = zone_series(spark, base)
    p, model = _withheld_model(y)
    end = F.date_sub(F.lit(REPORT_DAY).cast("date"), 1)
    cols = [KEY, "day", "metric", "lower_bound", "upper_bound", "is_anomaly",
            "anomaly_probability", "direction"]
    scored = (ar1.in_sample(p, model, KEY, THRESHOLD).select(*cols)
              .unionByName(ar1.score_withheld(y, model, KEY, _cut(), end, THRESHOLD).select(*cols)))
    div = classify.divergence(F.col("metric"), F.col("lower_bound"), F.col("upper_bound"),
                              F.col("direction"))
    out = scored.withColumn("divergence", div)
    out = out.withColumn("is_filtered", classify.is_filtered(F.col("divergence"), MIN_DIVERGENCE))
    return (out.where((F.col("is_anomaly") == True) & (F.col("is_filtered") == False))
            .select(KEY, "day", "metric", "direction", "divergence", "lower_bound",
                    "upper_bound", "anomaly_probability"))


def zone_anomaly_drivers(spark: SparkSession, base: str) -> DataFrame:
    """The shops and channels that moved each anomalous zone away from its usual revenue."""
    return drivers.zone_drivers(read_table(spark, base, "order_lines"),
                                zone_revenue_anomaly_feed(spark, base).transform(materialize))


def revenue_anomaly_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Revenue anomalies of company, zones, channels and shops, each with the broadest level that shows it."""
    revenue = rollup.daily_revenue(read_table(spark, base, "order_lines")).transform(materialize)
    return rollup.with_root_level(rollup.anomalies(revenue, THRESHOLD).transform(materialize))


# An alert on the gap-filled sales of each SKU, so that days without sales are scored too.
FILLED_VIEW = "sku_sales_every_day"
FILLED_ALERT = Alert(alert_name="", alert="SKU units, days without sales included", type="arima", source_table=FILLED_VIEW,
                     metric="qty", ml_columns=["qty"], grouping_columns=["sku"], date_column="day", train_window_days=60,
                     anomaly_threshold=THRESHOLD)


def gap_filled_sku_alert(spark: SparkSession, base: str) -> DataFrame:
    """Anomalies of an alert whose source is a saved view of gap-filled SKU sales."""
    catalog = Catalog(spark, base, ["sku_sales"])
    catalog.save_view(FILLED_VIEW, source_reports.no_gaps_series(spark, base))
    rows = series.alert_series(catalog.source(FILLED_ALERT.source_table), FILLED_ALERT)
    y = (rows.groupBy(F.col("group_cols").alias("sku"), F.to_date("date_col").alias("day"))
         .agg(F.avg("metric").alias("y")).transform(materialize))
    p = ar1.pairs(y, "sku")
    return (ar1.in_sample(p, ar1.fit(p, "sku"), "sku", FILLED_ALERT.anomaly_threshold).where("is_anomaly")
            .select("sku", "day", "metric", "expected", "lower_bound", "upper_bound", "direction"))
