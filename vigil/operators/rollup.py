"""Revenue anomalies at every level of the business, traced to the broadest level that shows them.

The levels nest: the company holds zones, a zone holds channels, a channel
holds shops.  Lines are summed once per shop and day; the broader levels add up
those sums, so that all levels have the same total each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators import ar1
from vigil.operators.lines import lines_once, money, utc_day

# Each level, broadest first, with the columns that name one of its series.
LEVELS = {"company": [], "zone": ["zone"], "channel": ["zone", "channel"], "shop": ["zone", "channel", "shop_id"]}
NAMES = LEVELS["shop"]
LEAST_PAIRS = 8


def daily_revenue(lines: DataFrame) -> DataFrame:
    """``series`` (its level and names), ``day`` and revenue ``y`` of every level.

    Each line counts once and lines without an amount don't count.  A NULL
    zone or channel is a value of its own; names that a level doesn't use are NULL.
    """
    amounts = lines_once(lines, ["line_id", *NAMES, "ts", "amount"]).withColumn("amount", money(F.col("amount")))
    shops = (amounts.where(F.col("amount").isNotNull()).groupBy(*NAMES, utc_day().alias("day"))
             .agg(F.sum("amount").alias("amount")))
    nothing = {name: F.lit(None).cast(shops.schema[name].dataType) for name in NAMES}
    series = [F.struct(F.lit(level).alias("level"),
                       *[(F.col(name) if name in used else nothing[name]).alias(name) for name in NAMES])
              for level, used in LEVELS.items()]
    return (shops.select(F.explode(F.array(*series)).alias("series"), "day", "amount")
            .groupBy("series", "day").agg(F.sum("amount").cast("double").alias("y")))


def with_root_level(anomalies: DataFrame) -> DataFrame:
    """Add ``root_level``: the broadest level that holds the row's series and moved the same way that day."""
    found, levels = anomalies, list(LEVELS)
    for i, level in enumerate(levels[:-1]):
        same = [*LEVELS[level], "day", "direction"]
        broader = (anomalies.where(F.col("level") == level)
                   .select(*[F.col(name).alias(f"_{name}") for name in same], F.lit(level).alias(f"in_{level}")))
        matches = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in same]
        found = (found.join(broader, [F.col("level").isin(levels[i + 1:]), *matches], "left")
                 .drop(*[f"_{name}" for name in same]))
    flags = [f"in_{level}" for level in levels[:-1]]
    return found.withColumn("root_level", F.coalesce(*flags, "level")).drop(*flags)


def anomalies(revenue: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Anomalous days of the series of ``daily_revenue``, each scored by its own first-order model."""
    pairs = ar1.pairs(revenue, "series")
    models = ar1.fit(pairs, "series").where((F.col("n_pairs") >= LEAST_PAIRS) & F.col("slope").isNotNull())
    return (ar1.in_sample(pairs, models, "series", threshold).where("is_anomaly")
            .select("series.*", "day", "metric", "expected", "direction"))
