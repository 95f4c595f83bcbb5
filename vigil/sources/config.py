"""Alert definitions: reading the sheet, resolving it, fingerprinting models.

The configuration is a small table (one row per alert) that drives every
job.  It is resolved with DataFrame expressions; jobs then collect the few
resolved rows to the driver and build one lazy plan per source.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.parsing import finite_decimal_text

# The alert sheet's columns and their declared types, in sheet order.
ALERT_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("alert", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("ml_columns", T.StringType()),
    T.StructField("grouping_columns", T.StringType()),
    T.StructField("entity_column", T.StringType()),
    T.StructField("date_column", T.StringType()),
    T.StructField("population_col", T.StringType()),
    T.StructField("min_population", T.LongType()),
    T.StructField("train_window_days", T.LongType()),
    T.StructField("retrain_interval_days", T.LongType()),
    T.StructField("anomaly_threshold", T.DoubleType()),
    T.StructField("backfill_days", T.LongType()),
    T.StructField("error_check", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("granularity", T.StringType()),
    T.StructField("explanation_format", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("minimal_divergence", T.StringType()),
])

DEFAULT_REGION = "RU"
DEFAULT_GRANULARITY = "DAILY"
SCORED_TYPE = "arima"

# A column name inside a list: a maximal run of ASCII word characters.
NAME_RUN = r"[A-Za-z0-9_]+"

# The ten settings that define a model; changing any of them needs a refit.
TRAINING_SETTINGS = ["table", "date_column", "metric", "grouping_columns",
                     "train_window_days", "population_col", "min_population",
                     "region", "granularity", "backfill_days"]

SETTINGS_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("date_column", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("grouping_columns", T.ArrayType(T.StringType())),
    T.StructField("train_window_days", T.DoubleType()),
    T.StructField("population_col", T.StringType()),
    T.StructField("min_population", T.DoubleType()),
    T.StructField("region", T.StringType()),
    T.StructField("granularity", T.StringType()),
    T.StructField("backfill_days", T.DoubleType()),
])


def read_alert_sheet(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load the alert sheet with its header and declared types.

    Columns the sheet lacks are added as NULL, extra columns are ignored and
    every column is cast to its declared type (unreadable values become
    NULL), so a hand-edited CSV and a Parquet export resolve alike.
    """
    reader = spark.read
    if fmt == "csv":
        # Quoted text may hold line breaks, and two quotes for one; an empty cell is NULL.
        raw = reader.options(header=True, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False,
                             ignoreTrailingWhiteSpace=False).csv(path)
        raw = raw.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in raw.columns])
    elif fmt == "json":
        raw = reader.json(path)
    else:
        raw = reader.format(fmt).load(path)
    return conform_sheet(raw)


def conform_sheet(raw: DataFrame) -> DataFrame:
    present = {c.lower(): c for c in raw.columns}
    cols = []
    for fld in ALERT_SCHEMA.fields:
        src = present.get(fld.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(fld.dataType).alias(fld.name))
        elif raw.schema[src].dataType == fld.dataType:
            cols.append(F.col(f"`{src}`").alias(fld.name))
        else:
            cols.append(F.col(f"`{src}`").try_cast(fld.dataType).alias(fld.name))
    return raw.select(*cols)


def name_list(col: Column) -> Column:
    return F.regexp_extract_all(col, F.lit(NAME_RUN), 0)


def resolve_config(sheet: DataFrame, keep_untyped: bool = False) -> DataFrame:
    """Typed, defaulted alert rows; rows without a type are dropped.

    ``alert_name`` is the hex SHA-1 of the alert text as stored, column lists
    become arrays of names, ``metric`` is the first listed metric and region,
    granularity and backfill get their defaults.
    """
    ml = name_list(F.col("ml_columns"))
    rows = sheet if keep_untyped else sheet.where(F.col("type").isNotNull())
    return (rows
            .select(
                F.sha1(F.col("alert").cast("binary")).alias("alert_name"),
                "alert", "type",
                F.col("table").alias("source_table"),
                F.get(ml, 0).alias("metric"),
                ml.alias("ml_columns"),
                name_list(F.col("grouping_columns")).alias("grouping_columns"),
                "date_column", "entity_column", "population_col", "min_population",
                "train_window_days", "retrain_interval_days", "anomaly_threshold",
                F.coalesce("backfill_days", F.lit(0).cast("bigint")).alias("backfill_days"),
                "error_check",
                F.coalesce("region", F.lit(DEFAULT_REGION)).alias("region"),
                F.coalesce("granularity", F.lit(DEFAULT_GRANULARITY)).alias("granularity"),
                "explanation_format",
                finite_decimal_text(F.col("minimal_divergence")).alias("minimal_divergence"),
            ))


def settings_struct(cfg_cols: dict[str, Column] | None = None) -> Column:
    """The ten training settings of a resolved config row as a struct.

    ``min_population`` only counts when ``population_col`` is set.
    """
    c = cfg_cols or {}
    get = lambda n, d: c.get(n, F.col(d))
    pop = get("population_col", "population_col")
    return F.struct(
        get("table", "source_table").alias("table"),
        get("date_column", "date_column").alias("date_column"),
        get("metric", "metric").alias("metric"),
        get("grouping_columns", "grouping_columns").alias("grouping_columns"),
        get("train_window_days", "train_window_days").cast("double").alias("train_window_days"),
        pop.alias("population_col"),
        F.when(pop.isNotNull(), get("min_population", "min_population"))
        .cast("double").alias("min_population"),
        get("region", "region").alias("region"),
        get("granularity", "granularity").alias("granularity"),
        get("backfill_days", "backfill_days").cast("double").alias("backfill_days"),
    )


def parse_settings(col: Column) -> Column:
    """Stored settings JSON as the settings struct (same normalisation)."""
    s = F.from_json(col, SETTINGS_SCHEMA)
    return F.struct(
        s["table"].alias("table"), s["date_column"].alias("date_column"),
        s["metric"].alias("metric"), s["grouping_columns"].alias("grouping_columns"),
        s["train_window_days"].alias("train_window_days"),
        s["population_col"].alias("population_col"),
        F.when(s["population_col"].isNotNull(), s["min_population"]).alias("min_population"),
        s["region"].alias("region"), s["granularity"].alias("granularity"),
        s["backfill_days"].alias("backfill_days"),
    )


def _json_value(col: Column) -> Column:
    """JSON text of one scalar (NULL becomes null)."""
    return F.regexp_extract(F.to_json(F.array(col)), r"^\[(.*)\]$", 1)


def settings_json(s: Column) -> Column:
    """Canonical settings text: keys sorted, ', ' and ': ' separators.

    Whole numbers print without a fraction, so the text of equal settings is
    equal however they were typed.
    """
    parts = []
    for key in sorted(TRAINING_SETTINGS):
        v = s[key]
        if key == "grouping_columns":
            text = F.when(v.isNull(), F.lit("null")).otherwise(F.concat(
                F.lit("["), F.array_join(F.transform(v, _json_value), ", "), F.lit("]")))
        elif key in ("train_window_days", "min_population", "backfill_days"):
            text = F.coalesce(F.when(v == F.floor(v), v.cast("bigint").cast("string"))
                              .otherwise(v.cast("string")), F.lit("null"))
        else:
            text = _json_value(v)
        parts.append(F.concat(F.lit(f'"{key}": '), text))
    return F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}"))


def model_name(s: Column) -> Column:
    """Stable model fingerprint: equal settings give equal names."""
    return F.concat(F.lit("mdl_"), F.substring(F.sha1(settings_json(s).cast("binary")), 1, 20))


def with_identity(cfg: DataFrame) -> DataFrame:
    """Add ``settings`` (struct), ``settings_json`` and ``model_name``."""
    return (cfg.withColumn("settings", settings_struct())
            .withColumn("settings_json", settings_json(F.col("settings")))
            .withColumn("model_name", model_name(F.col("settings"))))


def settings_match(left: Column, right: Column) -> Column:
    """Null-safe, field-by-field equality of two settings structs."""
    cond = F.lit(True)
    for key in TRAINING_SETTINGS:
        cond = cond & left[key].eqNullSafe(right[key])
    return cond


@dataclass
class Alert:
    """One resolved alert row, as the per-alert jobs use it."""
    alert_name: str | None
    alert: str | None
    type: str | None
    source_table: str | None
    metric: str | None
    ml_columns: list = field(default_factory=list)
    grouping_columns: list = field(default_factory=list)
    date_column: str | None = None
    entity_column: str | None = None
    population_col: str | None = None
    min_population: int | None = None
    train_window_days: int | None = None
    retrain_interval_days: int | None = None
    anomaly_threshold: float | None = None
    backfill_days: int = 0
    error_check: str | None = None
    region: str = DEFAULT_REGION
    granularity: str = DEFAULT_GRANULARITY
    explanation_format: str | None = None
    minimal_divergence: float | None = None
    model_name: str | None = None
    settings_json: str | None = None

    @classmethod
    def from_row(cls, row) -> "Alert":
        d = row.asDict()
        d.pop("settings", None)
        known = set(cls.__dataclass_fields__)
        return cls(**{k: v for k, v in d.items() if k in known})
