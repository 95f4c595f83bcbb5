"""What moved an anomalous value: each member's change against its usual share of the total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.lines import lines_once, money, utc_day

BASELINE_DAYS = 28


def zone_drivers(lines: DataFrame, anomalies: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """Per anomalous zone and day: the change of every shop and of every channel.

    A member's usual revenue is its revenue over the ``days`` before, divided
    by those of them on which the zone has any.  Members that are absent that
    day, or on all days before, take part with 0.  Changes are compared in whole
    cents times baseline days, so those of both dimensions add up to the same.
    """
    wanted = anomalies.select("zone", "day").distinct()
    nearby = wanted.select("zone", F.col("day").alias("alarm"), F.explode(F.sequence(F.lit(0), F.lit(days))).alias("back"))
    nearby = nearby.select("zone", "alarm", "back", F.date_sub("alarm", F.col("back")).alias("day"))
    cents = F.sum((money(F.col("amount")) * 100).cast("long")).alias("cents")
    once = lines_once(lines, ["line_id", "zone", "shop_id", "channel", "ts", "amount"]).where(F.col("amount").isNotNull())
    sold = (once.withColumn("day", utc_day()).join(nearby.select("zone", "day").distinct(), ["zone", "day"], "left_semi")
            .groupBy("zone", "day", "shop_id", "channel").agg(cents))

    def dimension(name: str, member: Column) -> Column:
        return F.struct(F.lit(name).alias("dimension"), member.cast("string").alias("member"))

    today = F.col("back") == 0
    around = sold.join(nearby, ["zone", "day"])
    baseline = (around.where(~today).groupBy("zone", "alarm").agg(F.count_distinct("day").alias("baseline")))
    members = (around.withColumn("of", F.explode(F.array(dimension("shop", F.col("shop_id")), dimension("channel", F.col("channel")))))
               .groupBy("zone", "alarm", "of.dimension", "of.member")
               .agg(F.sum(F.when(today, F.col("cents")).otherwise(0)).alias("now"),
                    F.sum(F.when(today, 0).otherwise(F.col("cents"))).alias("before"))
               .join(baseline, ["zone", "alarm"], "left")
               .withColumn("n", F.coalesce("baseline", F.lit(1)))
               .withColumn("moved", F.col("now") * F.col("n") - F.col("before")))
    total = F.sum("moved").over(Window.partitionBy("zone", "alarm", "dimension"))
    usual = F.col("before") / F.col("n") / 100
    return members.select("zone", F.col("alarm").alias("day"), "dimension", "member", (F.col("now") / 100).alias("revenue"),
                          usual.alias("usual"), (F.col("moved") / F.col("n") / 100).alias("change"),
                          F.try_divide(F.col("moved").cast("double"), total.cast("double")).alias("share"))
