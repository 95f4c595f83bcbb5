"""Nearest neighbours with a vantage-point tree per shard.

A tree splits a shard's vectors by their distance from a vantage point.  By
the triangle inequality a branch cannot hold anything nearer than the gap
between the query's distance and the branch's distance range.  The gap is
multiplied by a factor before it is compared with the worst neighbour found:
above one, more branches are skipped and some neighbours may be missed; one
gives exact search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

LEAF = 256
SHARD_VECTORS, BLOCK_QUERIES = 8_192, 4_096


def distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision, a row for each of ``to``."""
    rows = [np.sqrt(np.square(points - one).sum(axis=1)) for one in to]
    return np.array(rows).reshape(len(to), len(points))


class Tree:
    """A shard's tree; every vector lies in one leaf."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, seed: int = 0):
        self.ids, self.points = ids, points
        self.rng = np.random.default_rng(seed)
        self.root = self._split(np.arange(len(ids)))

    def _split(self, members: np.ndarray):
        if len(members) > LEAF:
            vantage = self.points[self.rng.choice(members)]
            away = distances(self.points[members], vantage[None])[0]
            near = away <= np.median(away)
            if not near.all():
                sides = [(float(away[s].min()), float(away[s].max()), self._split(members[s]))
                         for s in (near, ~near)]
                return vantage, sides
        return members

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float = 1.0):
        """Distances and ids (query x k, nearest first, ties to the smaller id).

        A vector with the query's own id is passed over; missing neighbours
        have an infinite distance.
        """
        best = np.full((len(queries), k), np.inf)
        who = np.full((len(queries), k), np.iinfo(np.int64).max)

        def visit(node, active):
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                away = distances(self.points[node], queries[active])
                ids = np.broadcast_to(self.ids[node], away.shape)
                away = np.where(ids == query_ids[active][:, None], np.inf, away)
                away, ids = np.hstack([best[active], away]), np.hstack([who[active], ids])
                order = np.lexsort((ids, away), axis=1)[:, :k]
                best[active] = np.take_along_axis(away, order, 1)
                who[active] = np.take_along_axis(ids, order, 1)
                return
            vantage, sides = node
            away = distances(queries[active], vantage[None])[0]
            gaps = np.array([np.maximum(0, np.maximum(low - away, away - high)) for low, high, _ in sides])
            first = gaps.argmin(axis=0)
            for turn in (0, 1):
                for side in (0, 1):
                    mine = (first == side) == (turn == 0)
                    # The slack covers rounding, so that ties are never skipped.
                    open_ = factor * gaps[side] <= best[active, -1] + 1e-9
                    visit(sides[side][2], active[mine & open_])

        visit(self.root, np.arange(len(queries)))
        return best, who


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, factor: float = 1.0,
                       key: str = "vec_id", vector: str = "embedding",
                       shard_vectors: int = SHARD_VECTORS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` nearest other vectors of each query: query_id, rank, vec_id, score.

    Vectors are dealt to shards and queries to blocks, both of bounded size,
    and each pair of shard and block is one piece of work.  Rows without a key
    or a usable vector take no part; of rows with one key the smallest vector
    counts.  Only vectors of one length are compared.
    """
    rows = (vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("point"),
                           is_query.alias("asks"))
            .filter(F.col("id").isNotNull() & usable(F.col("point")))
            .groupBy("id").agg(F.min("point").alias("point"), F.max("asks").alias("asks")))
    counts = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, -(-counts[0] // shard_vectors)), max(1, -(-counts[1] // block_queries))
    size = F.size("point").alias("size")
    everyone = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = rows.select(size, F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"),
                         everyone(blocks).alias("block"), "id", "point")
    asked = rows.filter("asks").select(size, everyone(shards).alias("shard"),
                                       F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "point")

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        def columns(part):
            part = part.sort_by([("id", "ascending")])
            flat = part.column("point").combine_chunks().flatten().to_numpy()
            return part.column("id").to_numpy(), flat.reshape(len(part), -1)

        if not len(shard) or not len(block):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        (ids, points), (query_ids, queries) = columns(shard), columns(block)
        score, who = Tree(ids, points).nearest(query_ids, queries, k, factor)
        found = np.isfinite(score)
        return pa.table({"query_id": np.repeat(query_ids, k)[found.ravel()], "vec_id": who[found],
                         "score": score[found]})

    found = (stored.groupBy("size", "shard", "block").cogroup(asked.groupBy("size", "shard", "block"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
