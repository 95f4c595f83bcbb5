"""Classification of scored points: direction, divergence, filters, text."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIGHER, LOWER, MIDDLE = "Higher", "Lower", "Middle"


def direction(metric: Column, lower: Column, upper: Column) -> Column:
    """'Higher' above the band, 'Lower' below it, 'Middle' otherwise (NULLs too)."""
    return (F.when(metric > upper, F.lit(HIGHER))
            .when(metric < lower, F.lit(LOWER))
            .otherwise(F.lit(MIDDLE)))


def divergence(metric: Column, lower: Column, upper: Column, dir_col: Column) -> Column:
    """Relative distance past the breached bound.

    For a point inside the band it is the ratio of the metric to the band's
    centre, so a normal point has a divergence near 1.  A zero divisor or a
    NULL input gives NULL.
    """
    return (F.when(dir_col == HIGHER, F.try_divide(metric, F.abs(upper)) - 1)
            .when(dir_col == LOWER, 1 - F.try_divide(metric, F.abs(lower)))
            .when((metric == lower) & (metric == upper), F.lit(0.0))
            .otherwise(F.try_divide(metric, F.abs((upper + lower) / 2))))


def is_filtered(div: Column, minimal_divergence: float | None) -> Column:
    """Small-deviation filter; FALSE when no minimum is set."""
    if minimal_divergence is None:
        return F.lit(False)
    return div < F.lit(float(minimal_divergence))


# Guards the session setting that ``with_error_flag`` changes for a moment.
_setting = Lock()


def with_error_flag(df: DataFrame, check: Column) -> DataFrame:
    """Add ``is_error`` from an alert owner's own predicate; never NULL.

    In a predicate, a division by zero or an unreadable number gives NULL, so
    that one odd row doesn't fail the scoring of all others.
    """
    conf = df.sparkSession.conf
    with _setting:
        strict = conf.get("spark.sql.ansi.enabled")
        conf.set("spark.sql.ansi.enabled", "false")
        try:
            return df.withColumn("is_error", F.coalesce(check.cast("boolean"), F.lit(False)))
        finally:
            conf.set("spark.sql.ansi.enabled", strict)


def fmt_number(col: Column, decimals: int = 2) -> Column:
    """Fixed-point text rounded half away from zero; NULL prints as 'NULL'."""
    return (F.when(col.isNull(), F.lit("NULL"))
            .otherwise(F.format_string(f"%.{decimals}f", F.round(col, decimals))))


def fmt_text(col: Column) -> Column:
    """Any value as text for an explanation; NULL prints as 'NULL'."""
    return F.coalesce(col.cast("string"), F.lit("NULL"))
