"""Arithmetic on timestamps without time zone, independent of the session zone.

Casting such a timestamp to a zoned one shifts it by the session's offset,
which changes across daylight-saving transitions; these helpers count
microseconds from the epoch on the wall clock instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def micros(col: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to ``col`` (a wall-clock timestamp)."""
    return F.timestamp_diff("MICROSECOND", _epoch(), col.cast("timestamp_ntz"))


def from_micros(us: Column) -> Column:
    """The wall-clock timestamp ``us`` microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", us, _epoch())


def trunc_hour(col: Column) -> Column:
    """``col`` truncated to its hour."""
    return from_micros(F.floor(micros(col) / F.lit(HOUR_US)) * F.lit(HOUR_US))
