"""Zero-filling of sparse daily series.

A series with no row on a day says nothing about that day, so a drop to zero
sales can never be flagged.  Filling builds one date spine per active group
(from its first day above a minimum to today) and left-joins the rows onto
it.  Groups that never exceed the minimum are left out, which keeps
low-volume series from costing model time and from raising false alarms.

The spine is generated per group (linear in series length) and the final
join is keyed on (group, day), so one very large group is spread over many
partitions by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_date(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("date")


def series_starts(df: DataFrame, groups: list[str], metric: str, date: str,
                  min_metric: float) -> DataFrame:
    """First date per group whose metric is strictly above ``min_metric``."""
    return (df.where(F.col(date).isNotNull()
                     & (F.col(metric).cast("double") > F.lit(float(min_metric))))
            .groupBy(*groups)
            .agg(F.min(date).alias("first_date")))


def history_starts(df: DataFrame, groups: list[str], metric: str, date: str,
                   min_metric: float) -> DataFrame:
    """Start at the earliest dated row of every group that ever qualifies."""
    above = (F.col(metric).cast("double") > F.lit(float(min_metric))).cast("int")
    return (df.groupBy(*groups)
            .agg(F.max(above).alias("qualifies"),
                 F.min(F.when(F.col(date).isNotNull(), F.col(date))).alias("first_date"))
            .where((F.col("qualifies") == 1) & F.col("first_date").isNotNull())
            .drop("qualifies"))


def _key_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, keeping one copy of each key."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def trim_to_active(df: DataFrame, starts: DataFrame, groups: list[str], date: str) -> DataFrame:
    """Rows on or after their group's start; other groups are dropped."""
    return (_key_join(df, starts, groups, "inner")
            .where(F.col(date) >= F.col("first_date"))
            .drop("first_date"))


def date_spine(starts: DataFrame, groups: list[str], as_of, date: str = "day") -> DataFrame:
    """One row per group and day from its start to ``as_of`` inclusive."""
    end = _as_date(as_of)
    return (starts.where(F.col("first_date") <= end)
            .select(*groups, F.explode(F.sequence(F.col("first_date"), end)).alias(date)))


def fill_gaps(df: DataFrame, groups: list[str], metric: str, date: str, min_metric: float,
              as_of, keep_history: bool = False) -> DataFrame:
    """Zero-filled daily rows of every active group up to ``as_of``.

    Rows keep their other columns; a day without rows gets the group, the
    day and metric 0 with other columns NULL.  NULL metrics become 0,
    repeated rows stay repeated.  Output columns: other columns, grouping
    columns, metric, date - all under their original names.
    """
    starts = (history_starts if keep_history else series_starts)(df, groups, metric, date,
                                                                  min_metric)
    spine = date_spine(starts, groups, as_of, date)
    rows = df.where(F.col(date).isNotNull())
    filled = _key_join(spine, rows, groups + [date], "left")
    others = [c for c in df.columns if c not in groups and c not in (metric, date)]
    metric_type = df.schema[metric].dataType
    return filled.select(*others, *groups,
                         F.coalesce(F.col(metric), F.lit(0).cast(metric_type)).alias(metric),
                         F.col(date))
