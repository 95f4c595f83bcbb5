"""Column expressions that read loosely typed text into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date written yyyy-MM-dd, optionally followed by 'T' or a space and a time.
ISO_DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ].*)?$"
# A plain decimal number with optional sign, fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def day_text_to_timestamp(col: Column) -> Column:
    """Read day text as a UTC timestamp; anything but ISO day text is NULL.

    A bare cast would also accept '2024' or '2024-01' and read numbers as
    epoch seconds, so the text is matched first.
    """
    text = col.cast("string")
    return F.when(text.rlike(ISO_DAY_PATTERN), text.try_cast("timestamp_ntz"))


def day_text_to_date(col: Column) -> Column:
    return day_text_to_timestamp(col).cast("date")


def decimal_text(col: Column) -> Column:
    """Read text as a double: outer spaces allowed, 'NaN' is NaN, else NULL."""
    text = F.trim(col.cast("string"))
    return (F.when(text == F.lit("NaN"), F.lit(float("nan")))
            .when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")))


def finite_decimal_text(col: Column) -> Column:
    """Like :func:`decimal_text` but NaN and infinities are unreadable."""
    text = F.trim(col.cast("string"))
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & ~F.isnan(value)
                  & (F.abs(value) != F.lit(float("inf"))), value)


def as_timestamp(col: Column, data_type: str | None) -> Column:
    """Read a source's time column as a UTC timestamp whatever its type.

    Strings follow :func:`day_text_to_timestamp`, dates become midnight and
    numbers are rejected (they are not dates).
    """
    if data_type is None or data_type == "string":
        return day_text_to_timestamp(col)
    if data_type in ("timestamp_ntz", "date"):
        return col.cast("timestamp_ntz")
    if data_type == "timestamp":
        return col.cast("timestamp_ntz")
    return F.lit(None).cast("timestamp_ntz")


def as_double(col: Column, data_type: str | None) -> Column:
    """Read a metric or population column as double whatever its type."""
    if data_type is None or data_type == "string":
        return decimal_text(col)
    if data_type in ("boolean",):
        return col.cast("int").cast("double")
    return col.try_cast("double")


def json_field(col: Column, field: str) -> Column:
    """Top-level JSON text field; NULL for NULL, invalid or missing."""
    return F.when(F.json_object_keys(col).isNotNull(),
                  F.get_json_object(col, f"$.{field}"))
