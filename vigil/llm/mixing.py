"""Mix sources to target weights by capped water-filling, in DataFrame operations only.

Sources share a token budget by weight.  A source holds at most a number of
epochs of its own size; what it cannot take goes to the others in proportion
to their weights until nobody is above its cap.  The documents of a source
are then repeated whole, and a seeded choice of them once more, until the
source's target is met to within one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from vigil.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
# Seeded buckets a source is cut into, so that no task orders a whole source.
BUCKETS = 4096


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = 1.5,
            epochs: float = 2.0) -> DataFrame:
    """Each source's ``target`` from a table of ``source`` and ``source_size``.

    ``weights`` go to the sources in code point order, null last, and repeat.
    ``budget`` is a multiple of all sizes, ``epochs`` the cap as a multiple of
    a source's own.  The level up to which weights are filled is found from
    running sums over the sources in the order in which they reach their cap.
    A table of sources is small, so one task may order it.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").isNull(), "source")
    nth = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighted = (sizes
                .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (nth + 1).cast("int")))
                .withColumn("cap", epochs * F.col("source_size"))
                .withColumn("total", min(budget, epochs) * F.sum("source_size").over(everything)))
    by_cap = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before, after = (by_cap.rowsBetween(Window.unboundedPreceding, -1),
                     by_cap.rowsBetween(0, Window.unboundedFollowing))
    level = ((F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    # The first source in this order that stays under its cap sets the level; those behind it come out lower.
    return (weighted.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
                        .over(everything))
            .withColumn("target", F.coalesce(F.least("cap", F.col("level") * F.col("weight")), F.col("cap")))
            .select("source", "source_size", "target"))


def repetitions(docs: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``times``, how often the mix takes each document.

    ``docs`` has ``doc_id``, ``source`` and ``size``.  Every document of a
    source comes as often as its target is a whole multiple of the source, and
    those that come first in a seeded order once more, while they fit.  What is
    then left is met as closely as one further document can.  Rows that agree
    in ``doc_id``, ``source`` and ``size`` are taken together.

    A source is cut into seeded buckets with known sums, so each task orders a
    small part of it, and the texts themselves are never moved.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    source, cell, row = ["_null", "_name"], ["_null", "_name", "_bucket"], ["_bucket", "_order", "doc_id", "size"]

    def placed(rows: DataFrame) -> DataFrame:
        return rows.withColumns({"_order": order, "_null": F.col("source").isNull(), "_name": F.coalesce("source", F.lit("")),
                                 "_bucket": F.pmod(order, F.lit(BUCKETS))})

    slim = stored(placed(docs.select("doc_id", "source", "size")).drop("source"), "mix")
    buckets = slim.groupBy(*cell).agg(F.sum("size").alias("_held"))
    shared = targets(buckets.groupBy(*source).agg(F.sum("_held").alias("source_size")).select(
        F.when(~F.col("_null"), F.col("_name")).alias("source"), "source_size"), **shares).select(
        F.col("source").isNull().alias("_null"), F.coalesce("source", F.lit("")).alias("_name"),
        "source_size", "target", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).alias("_whole"))
    shared = stored(shared.withColumn("_room", F.col("target") - F.col("_whole") * F.col("source_size")), "mix")

    so_far = Window.partitionBy(*source).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = buckets.withColumn("_before", F.coalesce(F.sum("_held").over(so_far), F.lit(0))).drop("_held")
    # The default frame ends with the last of equal rows, so these share their fate.
    until = F.sum("size").over(Window.partitionBy(*cell).orderBy("_order", "doc_id", "size"))
    alike = F.sum("size").over(Window.partitionBy(*cell, "_order", "doc_id", "size"))
    fits = (F.col("_room") > 0) & (F.col("_before") + F.col("_until") <= F.col("_room"))
    ordered = stored(slim.withColumns({"_until": until, "_alike": alike}).join(before, cell).join(shared, source)
                     .select(*source, F.struct(*row).alias("_row"), "size", "_alike", "_room", fits.alias("_fits")), "mix")
    # Stored, these tables of sources have a known size, so that no document is shuffled by its source.
    filled = stored(ordered.groupBy(*source).agg(
        F.min(F.when(~F.col("_fits"), F.col("_row"))).alias("_edge"),
        (F.first("_room") - F.sum(F.when(F.col("_fits"), F.col("size")).otherwise(0))).alias("_left")), "mix")
    miss = F.abs(F.col("_alike") - F.col("_left"))
    closest = (ordered.filter(~F.col("_fits")).join(filled, source).filter(miss < F.col("_left"))
               .groupBy(*source).agg(F.min(F.struct(miss.alias("miss"), "_row")).alias("_best")))
    plan = stored(shared.join(filled, source).join(closest, source, "left"), "mix")

    this = F.struct(*row)
    more = (F.col("_edge").isNull() | (this < F.col("_edge"))) | this.eqNullSafe(F.col("_best._row"))
    return (placed(docs).join(plan, source).withColumn("times", (F.col("_whole") + more.cast("int")).cast("int"))
            .drop("_order", "_room", "_whole", "_edge", "_left", "_best", *cell))


def mix_report(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Size, source size, target and words taken of every document; null texts have size 0."""
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    return repetitions(sized, seed).select(
        "doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"), "times", "source")


def mix(docs: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with all its columns."""
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"),
                        "doc_id", "source", count_words(F.col("text")).alias("size"))
    return (repetitions(whole, seed, **shares).filter("times > 0")
            .select("document", F.explode(F.sequence(F.lit(1), "times"))).select("document.*"))
