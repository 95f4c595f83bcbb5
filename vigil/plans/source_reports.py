"""Reports that prepare metric sources: SKU gap filling, order-line
aggregates and the shop reporting loads.

Parameters default to the packaged evaluation date (``REPORT_AS_OF``) and
the minimums the SKU and shop alerts use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import gaps, lines, shop_loads
from vigil.session import fresh_folder
from vigil.sources.tables import read_table

REPORT_DAY = "2024-07-01"
SKU_MIN_UNITS = 5
SHOP_MIN_REVENUE = 1000


def _sku_sales(spark, base):
    return read_table(spark, base, "sku_sales")


def series_starts(spark: SparkSession, base: str, min_metric: float = SKU_MIN_UNITS) -> DataFrame:
    """First day each SKU sold more than the minimum."""
    return gaps.series_starts(_sku_sales(spark, base), ["sku"], "qty", "day", min_metric)


def trim_to_active(spark: SparkSession, base: str, min_metric: float = SKU_MIN_UNITS) -> DataFrame:
    """SKU sales from each SKU's start on; SKUs that never started are dropped."""
    sales = _sku_sales(spark, base)
    starts = gaps.series_starts(sales, ["sku"], "qty", "day", min_metric)
    return gaps.trim_to_active(sales, starts, ["sku"], "day")


def active_date_spine(spark: SparkSession, base: str, min_metric: float = SKU_MIN_UNITS,
                      as_of: str = REPORT_DAY) -> DataFrame:
    """One row per active SKU and day from its start to ``as_of``."""
    starts = gaps.series_starts(_sku_sales(spark, base), ["sku"], "qty", "day", min_metric)
    return gaps.date_spine(starts, ["sku"], as_of, "day")


def no_gaps_series(spark: SparkSession, base: str, min_metric: float = SKU_MIN_UNITS,
                   as_of: str = REPORT_DAY) -> DataFrame:
    """Zero-filled daily SKU sales from each SKU's start to ``as_of``."""
    return gaps.fill_gaps(_sku_sales(spark, base), ["sku"], "qty", "day", min_metric, as_of)


def no_gaps_keep_history(spark: SparkSession, base: str, min_metric: float = SKU_MIN_UNITS,
                         as_of: str = REPORT_DAY) -> DataFrame:
    """Zero-filled daily SKU sales from each qualifying SKU's first sale."""
    return gaps.fill_gaps(_sku_sales(spark, base), ["sku"], "qty", "day", min_metric, as_of,
                          keep_history=True)


def sku_daily_units_from_lines(spark: SparkSession, base: str) -> DataFrame:
    """Daily units and lines per SKU from the order lines."""
    return lines.sku_daily_units(read_table(spark, base, "order_lines"))


def shop_revenue_from_lines(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue, orders and lines per shop from the order lines."""
    return lines.shop_daily_revenue(read_table(spark, base, "order_lines"))


def zone_channel_daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue and lines per zone and channel."""
    return lines.zone_channel_daily_revenue(read_table(spark, base, "order_lines"))


def zone_hourly_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Hourly revenue and buyers per zone."""
    return lines.zone_hourly_revenue(read_table(spark, base, "order_lines"))


def late_line_share(spark: SparkSession, base: str) -> DataFrame:
    """Per sale day, how many lines arrived late and how late."""
    return lines.late_line_share(read_table(spark, base, "order_lines"))


def no_gaps_shop_revenue(spark: SparkSession, base: str, min_metric: float = SHOP_MIN_REVENUE,
                         as_of: str = REPORT_DAY) -> DataFrame:
    """Zero-filled daily shop revenue from each shop's start to ``as_of``."""
    daily = lines.shop_daily_revenue(read_table(spark, base, "order_lines"))
    return gaps.fill_gaps(daily, ["shop_id"], "revenue", "day", min_metric, as_of)


def shop_daily_latest_load(spark: SparkSession, base: str) -> DataFrame:
    """Current figures of each shop, channel and day."""
    return shop_loads.latest_load(read_table(spark, base, "shop_daily"))


def shop_daily_restatement_report(spark: SparkSession, base: str) -> DataFrame:
    """Keys reloaded with different revenue."""
    return shop_loads.restatements(read_table(spark, base, "shop_daily"))


def shop_daily_parse_quarantine(spark: SparkSession, base: str,
                                out: str | None = None) -> DataFrame:
    """Split the shop loads into a typed clean table and a quarantine table.

    Both tables are written under ``out`` (a fresh folder in the shared
    checkpoint location by default); the quarantine table is returned.
    """
    from vigil.jobs.intake import split_shop_loads
    target = out or fresh_folder(spark, "shop_daily_intake")
    _, quarantine_path = split_shop_loads(read_table(spark, base, "shop_daily"), target)
    return spark.read.parquet(quarantine_path)
