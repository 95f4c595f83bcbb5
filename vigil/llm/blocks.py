"""Work on groups of any size with bounded memory."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def groups(batches, keys: int):
    """Gather sorted batches into one table per value of the first ``keys`` columns."""
    held, current = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
        change = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        edges = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for start, stop in zip(edges, edges[1:]):
            key = tuple(c[start] for c in columns)
            if held and key != current:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            current = key
    if held:
        yield pa.Table.from_batches(held)


def in_blocks(members: DataFrame, group: str, member: str, most: int) -> DataFrame:
    """Deal each group to blocks of about ``most`` members; any two blocks share a (group, a, b)."""
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / most).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    return (members.join(sizes, group).withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumns({"a": F.least("_own", "_other"), "b": F.greatest("_own", "_other")})
            # With more than one block, a block meets itself wherever it meets another.
            .filter((F.col("_blocks") == 1) | (F.col("a") != F.col("b"))))
