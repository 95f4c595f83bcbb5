"""Shop reporting loads: current figures, restatements and unreadable rows.

Shops reload a day's figures when they restate them, so the same
(day, shop, channel) key can appear several times.  These operators keep
every decision inside one aggregation keyed on that triple (NULL equal to
NULL); the per-key choice is a max over a struct, which aggregates
partially on each partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.parsing import ISO_DAY_PATTERN, finite_decimal_text
from vigil.functions.timeparts import micros

LOAD_KEY = ["day", "shop_id", "channel"]


def latest_load(loads: DataFrame) -> DataFrame:
    """The current row of each key: latest load, then greatest values."""
    pick = F.max(F.struct("loaded_at", "revenue", "visits", "orders", "zone")).alias("pick")
    return (loads.groupBy(*LOAD_KEY)
            .agg(pick, F.count(F.lit(1)).alias("loads"))
            .select(*LOAD_KEY, "pick.zone", "pick.revenue", "pick.visits", "pick.orders",
                    "pick.loaded_at", "loads"))


def restatements(loads: DataFrame) -> DataFrame:
    """Keys loaded with at least two different revenue texts."""
    first = F.max(F.struct((-micros(F.col("loaded_at"))).alias("t"),
                           F.col("revenue").alias("r")))
    last = F.max(F.struct(F.col("loaded_at").alias("t"), F.col("revenue").alias("r")))
    return (loads.groupBy(*LOAD_KEY)
            .agg(F.count(F.lit(1)).alias("loads"),
                 F.count_distinct("revenue").alias("versions"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"),
                 first.alias("first"), last.alias("last"))
            .where(F.col("versions") >= 2)
            .select(*LOAD_KEY, "loads", "versions", "first_loaded_at", "last_loaded_at",
                    F.col("first.r").alias("first_revenue"),
                    F.col("last.r").alias("last_revenue")))


def readable_day(col) -> F.Column:
    text = col.cast("string")
    return F.when(text.rlike(ISO_DAY_PATTERN), text.try_cast("timestamp_ntz"))


def parse_reason(loads: DataFrame) -> DataFrame:
    """Add ``reason`` ('bad_day', 'bad_revenue' or NULL) and typed values."""
    day_ts = readable_day(F.col("day"))
    rev = finite_decimal_text(F.col("revenue"))
    return (loads.withColumn("day_value", day_ts.cast("date"))
            .withColumn("revenue_value", rev)
            .withColumn("reason", F.when(F.col("day_value").isNull(), F.lit("bad_day"))
                        .when(F.col("revenue_value").isNull(), F.lit("bad_revenue"))))


def quarantine(loads: DataFrame) -> DataFrame:
    """Rows whose day or revenue cannot be read, with the reason."""
    return (parse_reason(loads).where(F.col("reason").isNotNull())
            .select("reason", *loads.columns))


def clean(loads: DataFrame) -> DataFrame:
    """Readable rows with typed day (date) and revenue (double)."""
    parsed = parse_reason(loads).where(F.col("reason").isNull())
    cols = [F.col("day_value").alias("day") if c == "day"
            else F.col("revenue_value").alias("revenue") if c == "revenue" else F.col(c)
            for c in loads.columns]
    return parsed.select(*cols)
