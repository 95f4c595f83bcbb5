"""Connected components of a graph of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vigil.llm.stored import stored


def _to_least(links: DataFrame, only_larger: bool) -> DataFrame:
    """Connect each node's neighbours to the least node around it.

    With ``only_larger`` the larger neighbours move, else the node itself and
    its smaller ones.  The links stay connected as they were.
    """
    if only_larger:
        around = links.union(links.select("low", "high")).toDF("node", "other")
    else:
        around = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    least = around.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    moved = around.join(least, "node")
    if only_larger:
        return moved.filter("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
    return (moved.filter("other <> least").select(F.col("other").alias("high"), F.col("least").alias("low"))
            .union(least.select("node", "least")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node it is connected to) for every linked node.

    ``links`` has two columns of one ordered type.  Each round roughly halves the
    distances; it ends when the links are stars around the roots.
    """
    a, b = links.columns
    links = stored(links.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "components")
    state = None
    while True:
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if found == state:
            break
        state = found
        links = stored(_to_least(_to_least(links, True), False), "components")
    return (links.select(F.col("high").alias("node"), F.col("low").alias("root"))
            .union(links.select("low", "low")).distinct())
