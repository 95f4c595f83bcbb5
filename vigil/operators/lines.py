"""Metric sources built from delivered order lines.

Front ends deliver some lines twice and some late.  Every aggregate here
counts a line once: lines are de-duplicated on ``line_id`` (a shuffle keyed
on an almost unique id, so evenly spread even when one shop dominates), and
the sums that follow aggregate partially on each partition before their
own, much smaller, shuffle.  Money is summed as a two-decimal decimal and
returned as double, so totals are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.timeparts import micros, trunc_hour

MONEY = "decimal(18,2)"


def money(col: Column) -> Column:
    return col.try_cast(MONEY)


def money_sum(col: Column) -> Column:
    """Exact sum of two-decimal amounts as double; NULL when all are NULL."""
    return F.sum(money(col)).cast("double")


def lines_once(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each delivered line once (copies share ``line_id`` and all values)."""
    df = lines.select(*columns) if columns else lines
    return df.dropDuplicates(["line_id"])


def utc_day(col: str = "ts") -> Column:
    return F.to_date(F.col(col))


def utc_hour(col: str = "ts") -> Column:
    return trunc_hour(F.col(col))


def shop_daily_revenue(lines: DataFrame) -> DataFrame:
    """Per shop and UTC day: revenue, distinct orders and lines."""
    once = lines_once(lines, ["line_id", "order_id", "shop_id", "ts", "amount"])
    return (once.groupBy("shop_id", utc_day().alias("day"))
            .agg(money_sum(F.col("amount")).alias("revenue"),
                 F.count_distinct("order_id").alias("orders"),
                 F.count("line_id").alias("lines")))


def sku_daily_units(lines: DataFrame) -> DataFrame:
    """Per SKU and UTC day: units (returns subtract) and distinct lines."""
    once = lines_once(lines, ["line_id", "sku", "ts", "qty"])
    return (once.groupBy("sku", utc_day().alias("day"))
            .agg(F.sum("qty").cast("bigint").alias("units"),
                 F.count("line_id").alias("lines")))


def zone_channel_daily_revenue(lines: DataFrame) -> DataFrame:
    """Per zone, channel and UTC day: revenue and distinct lines."""
    once = lines_once(lines, ["line_id", "zone", "channel", "ts", "amount"])
    return (once.groupBy("zone", "channel", utc_day().alias("day"))
            .agg(money_sum(F.col("amount")).alias("revenue"),
                 F.count("line_id").alias("lines")))


def zone_hourly_revenue(lines: DataFrame) -> DataFrame:
    """Per zone and UTC hour: revenue and distinct buying orders."""
    once = lines_once(lines, ["line_id", "order_id", "zone", "ts", "amount"])
    return (once.groupBy("zone", utc_hour().alias("hr"))
            .agg(money_sum(F.col("amount")).alias("revenue"),
                 F.count_distinct("order_id").alias("buyers")))


def late_line_share(lines: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per sale day: lines, late lines, the longest delay and when it settled."""
    once = lines_once(lines, ["line_id", "ts", "ingested_at"])
    delay_us = micros(F.col("ingested_at")) - micros(F.col("ts"))
    return (once.groupBy(utc_day().alias("day"))
            .agg(F.count("line_id").alias("lines"),
                 F.count(F.when(delay_us > F.lit(late_after_seconds * 1_000_000), 1))
                 .alias("late_lines"),
                 F.max(delay_us).alias("max_delay_us"),
                 F.max("ingested_at").alias("settled_at"))
            .select("day", "lines", "late_lines",
                    F.floor(F.col("max_delay_us") / F.lit(1_000_000)).cast("bigint")
                    .alias("max_delay_seconds"),
                    "settled_at"))


def zone_daily_revenue(lines: DataFrame) -> DataFrame:
    """Per non-NULL zone and UTC day with at least one amount: revenue."""
    once = lines_once(lines, ["line_id", "zone", "ts", "amount"])
    return (once.where(F.col("zone").isNotNull() & F.col("amount").isNotNull())
            .groupBy("zone", utc_day().alias("day"))
            .agg(money_sum(F.col("amount")).alias("y")))
