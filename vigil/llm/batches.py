"""Small helpers shared by the operators that run Python inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 4_000_000


def with_fields(schema: StructType, ddl: str) -> StructType:
    """A new schema with the fields of ``ddl`` behind those of ``schema``."""
    return StructType(schema.fields + StructType.fromDDL(ddl).fields)


def slices(batches, text: int, most: int = SLICE_BYTES):
    """Cut Arrow batches where the column at ``text`` passes ``most`` bytes; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column end to end, and where each row starts (one more: the end)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    column = pa.concat_arrays([column])
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def held_out(key: Column) -> Column:
    """True for the third of all keys that no model learns from; false for a null key."""
    return F.coalesce(F.crc32(key.cast("string")) % 3 == 1, F.lit(False))


def may_learn(key: Column) -> Column:
    """True for keys outside the held-out third; a null key is in neither part."""
    return F.coalesce(F.crc32(key.cast("string")) % 3 != 1, F.lit(False))
