"""Links between texts with similar shingle sets, confirmed on the full sets.

A class is one set of shingles, named by a 128-bit hash, so copies count once.
Classes that may be similar form candidate groups; a group too large for one
task is dealt to blocks, and every two blocks meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from vigil.llm import shingles
from vigil.llm.blocks import groups, in_blocks

GROUP_BLOCK = 1_000


def class_of(shingle_set: np.ndarray) -> bytes | None:
    """The name of a set's class; an empty set has none."""
    return xxhash.xxh3_128_digest(shingle_set.tobytes()) if len(shingle_set) else None


def spread(n: int, near) -> list[tuple[int, int]]:
    """Tie ``n`` members into groups: ``near(i, rest)`` tells which of the rest belong to i.

    Every member that was reached is compared with all not yet reached, so no
    link between two groups is overlooked and no pair is listed.
    """
    ties, rest = [], np.arange(n)
    while len(rest):
        first, rest = rest[0], rest[1:]
        reached = [first]
        while reached and len(rest):
            hit = near(reached.pop(), rest)
            ties.extend((first, other) for other in rest[hit])
            reached.extend(rest[hit])
            rest = rest[~hit]
    return ties


def tied(work: DataFrame, group: str, payload: str, tie) -> DataFrame:
    """Run ``tie(table) -> pairs of rows`` on each (group, a, b) and return the pairs' classes."""
    ordered = (work.select(group, "a", "b", "class", payload).repartition(group, "a", "b")
               .sortWithinPartitions(group, "a", "b", "class"))

    def run(batches):
        for table in groups(batches, 3):
            if len(table) > 1:
                pairs = np.array(tie(table), np.int64).reshape(-1, 2)
                members = table.column("class")
                yield pa.RecordBatch.from_arrays(
                    [members.take(pairs[:, i]).combine_chunks().cast(pa.binary()) for i in (0, 1)], names=["x", "y"])

    return ordered.mapInArrow(run, "x binary, y binary")


def _tie_by_sets(table: pa.Table, similar: int) -> list[tuple[int, int]]:
    sets = [shingles.shingle_set(t) for t in table.column("text").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(int(sizes.sum()) + 1, bool)
    kept: dict = {"rest": None}

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        if kept["rest"] is not rest:
            kept.update(rest=rest, flat=np.concatenate([codes[r] for r in rest]),
                        first=np.cumsum(sizes[rest]) - sizes[rest])
        marked[codes[i]] = True
        common = np.add.reduceat(marked[kept["flat"]], kept["first"], dtype=np.int64)
        marked[codes[i]] = False
        return 100 * common >= similar * (sizes[i] + sizes[rest] - common)

    return spread(len(table), near)


def similar_classes(docs: DataFrame, classes: DataFrame, candidates: DataFrame, similar: int) -> DataFrame:
    """Links ``x``, ``y`` that tie the classes whose sets overlap by ``similar`` per cent of their union.

    ``classes`` has ``doc_id``, ``text_key`` and ``class`` of each text,
    ``candidates`` the ``root`` of the candidate group of each class (``node``).
    One text stands for each class.
    """
    chosen = (classes.join(candidates.withColumnRenamed("node", "class"), "class")
              .groupBy("class", "root").agg(F.min(F.struct("doc_id", "text_key")).alias("row"))
              .select("class", "root", F.col("row.doc_id").alias("id"), F.col("row.text_key").alias("key")))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    work = in_blocks(chosen, "root", "class", GROUP_BLOCK).join(
        texts, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")))
    return tied(work, "root", "text", lambda table: _tie_by_sets(table, similar))
