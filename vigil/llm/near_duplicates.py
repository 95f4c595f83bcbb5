"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Every text gets its set of five-word shingles, the minima of the set under
   random permutations, one key for each band of minima, and the low bits of
   all minima packed into a short signature.
2. Sets that share a band key meet in one place.  Counting equal low bits, less
   those equal by chance, estimates their similarity; sets that may be similar
   enough are tied into candidate groups, without listing all pairs.
3. Within a candidate group the full sets are compared.  Links that hold make
   the final components.

Equal sets are one class from the start, so copies cost nothing after step 1.
A group too large for one task is dealt to blocks, and every two blocks meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from vigil.llm import shingles
from vigil.llm.batches import slices, with_fields
from vigil.llm.blocks import in_blocks
from vigil.llm.components import connected_components
from vigil.llm.confirm import class_of, similar_classes, spread, tied
from vigil.llm.stored import stored

SIMILAR = 75                       # least similarity in per cent
# Four standard deviations under the threshold: a lower estimate rules a link out.
LEAST_ESTIMATE = 0.58
BUCKET_BLOCK = 20_000


def sketches(docs: DataFrame) -> DataFrame:
    """Shingle count, class (a hash of the set, null if empty), band keys and signature of each text."""
    picked = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")

    def run(batches):
        for batch in slices(batches, 2):
            sets = [shingles.shingle_set(t) for t in batch.column(2).to_pylist()]
            least = [shingles.minima(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([class_of(s) for s in sets], pa.binary()),
                 pa.array([None if m is None else shingles.band_keys(m) for m in least], pa.list_(pa.int64())),
                 pa.array([None if m is None else shingles.pack_low_bits(m) for m in least], pa.binary())],
                names=["doc_id", "text_key", "n_shingles", "class", "bands", "signature"])

    return picked.mapInArrow(run, with_fields(
        picked.select("doc_id", "text_key").schema,
        "n_shingles long, class binary, bands array<long>, signature binary"))


def estimates(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity from packed low bits, corrected for minima whose low bits agree by chance."""
    differ = one ^ others
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    differ &= np.uint64(0x1111111111111111)
    equal = 1 - np.bitwise_count(differ).sum(axis=-1) / shingles.PERMUTATIONS
    chance = 2.0 ** -shingles.LOW_BITS
    return (equal - chance) / (1 - chance)


def _tie_by_signature(table: pa.Table) -> list[tuple[int, int]]:
    packed = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint64).reshape(len(table), -1)
    return spread(len(table), lambda i, rest: estimates(packed[i], packed[rest]) >= LEAST_ESTIMATE)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_key`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, and
    ``kept`` marks the document of that id, or one text of it where several
    have that id.  A text without words is linked with nothing and kept.  Rows
    with a null ``doc_id`` take part; one text of theirs is kept only where no
    linked row has an id.
    """
    sketched = stored(sketches(docs), "sketches")
    classes = sketched.filter(F.col("class").isNotNull())
    keys = classes.select("class", F.explode("bands").alias("band"))
    shared = (keys.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high"))
              .filter("low <> high").select("band"))
    signatures = classes.groupBy("class").agg(F.min("signature").alias("signature"))
    members = keys.join(shared, "band", "left_semi").distinct().join(signatures, "class")
    candidates = connected_components(tied(in_blocks(stored(members, "buckets"), "band", "class", BUCKET_BLOCK),
                                           "band", "signature", _tie_by_signature))

    linked = connected_components(similar_classes(docs, classes, candidates, SIMILAR))

    # The first row of a group stays; a row without an id comes last.
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    firsts = classes.groupBy("class").agg(F.min(row).alias("first"))
    placed = firsts.join(linked.withColumnRenamed("node", "class"), "class", "left")
    least = placed.filter(F.col("root").isNotNull()).groupBy("root").agg(F.min("first").alias("least"))
    of_class = placed.join(least, "root", "left").select("class", F.coalesce("least", "first").alias("stays"))
    alone = F.col("class").isNull()
    return (sketched.select("doc_id", "text_key", "n_shingles", "class").join(of_class, "class", "left")
            .select("doc_id", "n_shingles",
                    F.when(alone, F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("component_id"),
                    (alone | row.eqNullSafe(F.col("stays"))).alias("kept"), "text_key"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns unchanged.

    Of repeated rows with one ``doc_id`` and text, one stays.
    """
    kept = (near_duplicates(docs).filter("kept").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
            .distinct())
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    same: Column = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key"))
    return (keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text_key"]).drop("_text_key"))
