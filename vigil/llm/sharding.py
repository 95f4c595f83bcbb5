"""Two-pass external shuffle: scatter to memory-sized buckets, shuffle each, deal to shards.

The first pass sends every record to a bucket by a seeded hash of its key and
text, so buckets come out even and a record's bucket does not depend on how
the input is stored.  The second pass holds one bucket at a time and applies a
seeded Fisher-Yates shuffle.  The buckets' records in a row are the shuffled
corpus; it is dealt out to the shards in turn, so shard sizes differ by one
record at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from vigil.llm.batches import with_fields

BUCKET_BYTES = 32_000_000


def shuffle_to_shards(df: DataFrame, shards: int = 8, seed: int = 0, key: str = "doc_id",
                      text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``df`` with each record's ``shard`` and its ``slot`` there, both from 0 without gaps.

    Records may have null keys and texts; repeated rows are records of their
    own.  ``shard`` and ``slot`` replace columns of that name.
    """
    records = df.drop("shard", "slot")
    total = records.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64)).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    order = F.xxhash64(F.lit(seed), key, text)
    bucket = F.pmod(order, F.lit(buckets))
    before = Window.partitionBy(F.lit(0)).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (records.groupBy(bucket.alias("_bucket")).agg(F.count("*").alias("_rows"))
              .select("_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))

    def fisher_yates(part: pa.Table) -> pa.Table:
        # Rows arrive in any order: bring them into a fixed one first.
        part = part.sort_by([("_order", "ascending")])
        number = part.column("_bucket")[0].as_py()
        part = part.take(pa.array(np.random.default_rng([seed, number]).permutation(len(part))))
        return part.drop_columns(["_order"]).append_column("_place", pa.array(np.arange(len(part))))

    scattered = records.select("*", bucket.alias("_bucket"), order.alias("_order"))
    shuffled = scattered.groupBy("_bucket").applyInArrow(
        fisher_yates, with_fields(scattered.drop("_order").schema, "_place long"))
    place = F.col("_start") + F.col("_place")
    # One short row per bucket: a few MB for many terabytes of records.
    return (shuffled.join(F.broadcast(starts), "_bucket")
            .withColumns({"shard": (place % shards).cast("int"), "slot": F.floor(place / shards)})
            .drop("_bucket", "_start", "_place"))


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write a folder per shard, its files in slot order."""
    (shuffled.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def shard_report(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Where each document goes, with its size in bytes (plus one) and its text's checksum."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_to_shards(docs.select("doc_id", "text"), shards, seed).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
