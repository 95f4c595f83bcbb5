"""How large must a sample be before its mean settles?

Rows are shuffled repeatably (ordered by the MD5 of a seed and the row id),
numbered, and dealt round-robin into ``num_tests`` disjoint samples.  For
each sample the running mean is tracked; the typical sample size at which
one more row moves the mean by about ``noise_floor`` percent is the answer.

Nothing here uses a window over the whole input or over one sample:

* the rows are sorted once into ranges of about equal size, and a row's
  number is its place in its range plus the rows of earlier ranges - so even
  a part, or a group of copies, holding a third of all rows is numbered by
  many tasks;
* running sums are exact two-decimal sums built from block totals plus a
  running sum inside each block, and the previous running mean is derived
  from the same row, so no window spans a whole sample.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import materialize, stored

BLOCK_ROWS = 100_000
SUM_TYPE = "decimal(38,2)"


def shuffle_key(seed: int, id_col: str) -> Column:
    """Lower-case hex MD5 of '<seed>:<id>' - the repeatable shuffle order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def number_rows(df: DataFrame, seed: int, id_col: str, part: list[str] | None = None) -> DataFrame:
    """Add ``rn``: the 1-based position in shuffle order (within ``part``).

    Rows with equal id are copies; their relative order is immaterial.
    """
    part = list(part or [])
    # Sorting by range samples the rows before it moves them; they are kept so
    # that the input is read once.  The partition id splits a large group of
    # copies between ranges.
    rows = df.withColumn("_pid", F.spark_partition_id()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The id that Spark gives a row holds its partition above the lowest 33
        # bits and its place in the partition in these.  It is only stable while
        # the rows stay where they are, so they are checkpointed with it.
        placed = (rows.repartitionByRange(*part, shuffle_key(seed, id_col), id_col, "_pid")
                  .withColumn("_h", shuffle_key(seed, id_col))
                  .sortWithinPartitions(*part, "_h", id_col)
                  .drop("_h", "_pid")
                  .withColumn("_at", F.monotonically_increasing_id())
                  .withColumn("_range", F.shiftright("_at", 33).cast("int"))
                  .transform(materialize))
    finally:
        rows.unpersist()
    # One row for each range, and for each part in it.
    ranges = placed.groupBy(*part, "_range").agg(F.count(F.lit(1)).alias("_c"),
                                                 F.min("_at").alias("_first"))
    earlier = F.sum("_c").over(Window.partitionBy(*part).orderBy("_range")) - F.col("_c")
    # Stored, so that Spark knows its size and broadcasts it only if it is small.
    offsets = stored(ranges.select(*part, "_range", (earlier - F.col("_first") + 1).alias("_off")),
                     "sample_ranges")
    return (placed.join(offsets, part + ["_range"])
            .where(F.col(id_col).isNotNull())
            .withColumn("rn", F.col("_at") + F.col("_off"))
            .drop("_at", "_range", "_off"))


def split_samples(df: DataFrame, metric: str, num_tests: int, seed: int, id_col: str,
                  part: list[str] | None = None) -> DataFrame:
    """Non-NULL metric rows with ``rn``, ``sample`` and ``in_row``."""
    rows = df.where(F.col(metric).isNotNull()).select(*(part or []), id_col, metric)
    numbered = number_rows(rows, seed, id_col, part)
    k = F.lit(int(num_tests))
    return (numbered.withColumn("sample", F.pmod(F.col("rn"), k).cast("int"))
            .withColumn("in_row", F.ceil(F.col("rn") / k).cast("bigint")))


def convergence_curve(samples: DataFrame, metric: str, part: list[str] | None = None) -> DataFrame:
    """Running mean per sample and its relative step-to-step change."""
    part = list(part or [])
    keys = part + ["sample"]
    staged = samples.withColumn("_blk", F.floor((F.col("in_row") - 1) / BLOCK_ROWS)) \
                    .withColumn("_v", F.col(metric).cast(SUM_TYPE))
    blocks = staged.groupBy(*keys, "_blk").agg(F.sum("_v").alias("_bs"))
    w_blk = Window.partitionBy(*keys).orderBy("_blk")
    blocks = blocks.withColumn("_boff", F.sum("_bs").over(w_blk) - F.col("_bs"))
    w_in = (Window.partitionBy(*keys, "_blk").orderBy("in_row")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    run = (staged.withColumn("_cum_in", F.sum("_v").over(w_in))
           .join(blocks.select(*keys, "_blk", "_boff"), keys + ["_blk"])
           .withColumn("_cum", F.col("_boff") + F.col("_cum_in")))
    mean = F.col("_cum").cast("double") / F.col("in_row")
    prev = F.when(F.col("in_row") >= 2,
                  (F.col("_cum") - F.col("_v")).cast("double") / (F.col("in_row") - 1))
    avg_div = F.when(prev != 0, F.abs(F.lit(1.0) - mean / prev))
    return run.select(*part, "sample", "in_row", mean.alias("running_mean"),
                      avg_div.alias("avg_div"),
                      F.round(avg_div * 100).cast("bigint").alias("round_div"))


def sample_size(curve: DataFrame, noise_floor: int, part: list[str] | None = None) -> DataFrame:
    """Largest round_div at most ``noise_floor`` and the mean row it occurs at."""
    part = list(part or [])
    per_div = (curve.where(F.col("round_div").isNotNull()
                           & (F.col("round_div") <= F.lit(int(noise_floor))))
               .groupBy(*part, "round_div").agg(F.avg("in_row").alias("avg_row")))
    best = (per_div.groupBy(*part)
            .agg(F.max(F.struct("round_div", "avg_row")).alias("b")) if part
            else per_div.agg(F.max(F.struct("round_div", "avg_row")).alias("b")))
    return (best.where(F.col("b").isNotNull())
            .select(*part, F.col("b.round_div").alias("round_div"),
                    F.round(F.col("b.avg_row")).cast("double").alias("average_row")))


def estimate_sample_size(df: DataFrame, metric: str, noise_floor: int, num_tests: int,
                         seed: int, id_col: str, part: list[str] | None = None) -> DataFrame:
    """Shuffle, split, follow the running means and return the estimate:
    the largest rounded step change at most ``noise_floor`` percent and the
    mean sample size at which it occurs (one row per ``part`` value, or one
    row overall; none when no step is that small)."""
    samples = split_samples(df, metric, num_tests, seed, id_col, part)
    return sample_size(convergence_curve(samples, metric, part), noise_floor, part)
