"""The model store: catalog, models, bands, results and operation log.

All tables are Parquet under one root (a shared folder or object-store
prefix) and every write is an append of new files:

* ``catalog`` is an event table - a model is (re)registered or dropped by
  appending a row; the current catalog is the latest event per model;
* ``models`` and ``bands`` are partitioned by a write ``version`` and, below
  it, ``model_name``, as models are trained several at a time; the catalog row
  names the version readers use, so a failed or repeated training never
  exposes half-written bands;
* ``results`` are partitioned by ``alert_name`` below each write; an upsert
  appends the changed rows of one or all alerts at once, and readers keep the
  newest row per key (merge on read);
* ``log`` is the append-only operation log.

Appending only means a retried task or a rerun after a stop can never
destroy committed data, and readers prune partitions by name and version.
Superseded versions stay on disk for a retention job to remove.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.session import path_exists

CATALOG_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("settings", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("series_count", T.LongType()),
    T.StructField("horizon", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("dropped", T.BooleanType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

LOG_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("operation_time", T.TimestampNTZType()),
    T.StructField("severity", T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("op_data", T.StringType()),
])

RESULT_KEY = ["alert_name", "date_col", "group_cols"]
RESULT_COLUMNS = ["alert_name", "alert", "explanation", "entity", "date_col", "group_cols",
                  "metric", "is_anomaly", "is_error", "direction", "divergence", "population",
                  "lower_bound", "upper_bound", "anomaly_probability", "is_filtered"]


def _now() -> dt.datetime:
    """The current UTC wall clock."""
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def _tag(prefix: str) -> str:
    return f"{prefix}{uuid.uuid4().hex}"


def _with(schema: T.StructType, *names: str) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(n, T.StringType()) for n in names])


class Store:
    """Tables of one store root.

    Every append writes into its own leaf folder (``.../w=<tag>``), named by
    Hive-style partition values, so concurrent jobs never share an output
    directory and readers discover everything under the table root.  Reads
    use explicit schemas, so partition values stay strings.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _append(self, df: DataFrame, table: str, parts: dict[str, str] | None = None,
                split_by: tuple[str, ...] = ()) -> None:
        leaf = "/".join(f"{k}={v}" for k, v in (parts or {}).items())
        target = f"{self.path(table)}/{leaf + '/' if leaf else ''}w={_tag('w')}"
        df.write.mode("append").parquet(target, partitionBy=list(split_by) or None)

    def _read(self, table: str, schema: T.StructType, parts: tuple[str, ...] = ()) -> DataFrame:
        full = _with(schema, *parts, "w")
        p = self.path(table)
        if path_exists(self.spark, p):
            return self.spark.read.schema(full).parquet(p).select(*schema.fieldNames(), *parts)
        return self.spark.createDataFrame([], _with(schema, *parts))

    # -- seeding ---------------------------------------------------------
    def seed(self, catalog: DataFrame | None = None, log: DataFrame | None = None) -> "Store":
        """Start a store from an existing model catalog and operation log."""
        if catalog is not None and not path_exists(self.spark, self.path("catalog")):
            rows = catalog.select(
                "model_name", "settings", F.col("created_at").cast("timestamp_ntz"),
                F.col("series_count").cast("bigint"), F.lit(None).cast("bigint").alias("horizon"),
                F.lit(None).cast("string").alias("version"), F.lit(False).alias("dropped"),
                F.col("created_at").cast("timestamp_ntz").alias("recorded_at"))
            self._append(rows, "catalog")
        if log is not None and not path_exists(self.spark, self.path("log")):
            self._append(log.select(*LOG_SCHEMA.fieldNames()), "log")
        return self

    # -- catalog ---------------------------------------------------------
    def catalog_events(self) -> DataFrame:
        return self._read("catalog", CATALOG_SCHEMA)

    def catalog(self) -> DataFrame:
        """Current models: the latest event per model, unless it is a drop."""
        ev = self.catalog_events()
        last = (ev.groupBy("model_name")
                .agg(F.max(F.struct("recorded_at", "dropped", "settings", "created_at",
                                    "series_count", "horizon", "version")).alias("e")))
        return (last.where(~F.col("e.dropped"))
                .select("model_name", "e.settings", "e.created_at", "e.series_count",
                        "e.horizon", "e.version"))

    def register_model(self, model_name: str, settings: str, series_count: int, horizon: int,
                       version: str, at: dt.datetime) -> None:
        self.register_models([(model_name, settings, series_count, horizon)], version, at)

    def register_models(self, models: list[tuple[str, str, int, int]], version: str, at: dt.datetime) -> None:
        """Register several ``(model_name, settings, series_count, horizon)`` of one version in one write."""
        recorded = _now()
        rows = [(name, settings, at, int(count), int(horizon), version, False, recorded)
                for name, settings, count, horizon in models]
        self._append(self.spark.createDataFrame(rows, CATALOG_SCHEMA), "catalog")

    def drop_models(self, names: DataFrame, at: dt.datetime) -> None:
        """Record drops for the listed model names (bands become unreachable)."""
        cur = self.catalog().join(names.select("model_name").distinct(), "model_name")
        recorded = max(_now(), at)
        self._append(cur.select("model_name", "settings", "created_at", "series_count", "horizon",
                                "version", F.lit(True).alias("dropped"),
                                F.lit(recorded).cast("timestamp_ntz").alias("recorded_at")),
                     "catalog")

    # -- models and bands ------------------------------------------------
    def write_fits(self, models: DataFrame, bands: DataFrame) -> str:
        """Store models and bands, told apart by their ``model_name``, under a new version."""
        version = _tag("v")
        self._append(models, "models", {"version": version}, ("model_name",))
        self._append(bands, "bands", {"version": version}, ("model_name",))
        return version

    def fits_of_alerts(self, chosen: dict[str, tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
        """Models and bands with the ``alert_name`` that uses them, from each alert's model name and version."""
        users: dict[str, list[str]] = {}
        for alert_name, (model_name, version) in chosen.items():
            users.setdefault(f"{version}/{model_name}", []).append(alert_name)
        stored = F.concat_ws("/", "version", "model_name")
        names = F.coalesce(F.lit(None).cast("array<string>"),
                           *[F.when(stored == model, F.array(*map(F.lit, by))) for model, by in users.items()])

        def read(table: str, schema: T.StructType) -> DataFrame:
            rows = self._read(table, schema, ("model_name", "version")).where(stored.isin(list(users)))
            return rows.withColumn("alert_name", F.explode(names)).drop("model_name", "version")

        from vigil.operators.arima import BAND_SCHEMA, MODEL_SCHEMA
        return read("models", MODEL_SCHEMA), read("bands", BAND_SCHEMA)

    def bands(self, model_name: str, version: str) -> DataFrame:
        from vigil.operators.arima import BAND_SCHEMA
        b = self._read("bands", BAND_SCHEMA, ("model_name", "version"))
        return b.where((F.col("model_name") == model_name) & (F.col("version") == version))

    def models(self, model_name: str, version: str) -> DataFrame:
        from vigil.operators.arima import MODEL_SCHEMA
        m = self._read("models", MODEL_SCHEMA, ("model_name", "version"))
        return m.where((F.col("model_name") == model_name) & (F.col("version") == version))

    # -- results ---------------------------------------------------------
    def results(self, *alert_names: str) -> DataFrame:
        """Current results of every alert, or of the named ones: the latest written row
        of each (alert_name, date_col, group_cols).

        Upserts append only the rows they change; reading keeps the newest
        version of each key (one aggregation with partial aggregation, so a
        hot alert is spread over tasks), and rows never written again stay.
        """
        data = T.StructType([f for f in RESULT_SCHEMA.fields if f.name != "alert_name"]
                            + [T.StructField("written_at", T.TimestampNTZType())])
        res = self._read("results", data, ("alert_name",))
        if alert_names:
            res = res.where(F.col("alert_name").isin(*alert_names))
        values = [c for c in RESULT_COLUMNS if c not in RESULT_KEY]
        latest = F.max(F.struct("written_at", *values)).alias("r")
        return (res.groupBy(*RESULT_KEY).agg(latest)
                .select(*[F.col(c) if c in RESULT_KEY else F.col(f"r.{c}").alias(c)
                          for c in RESULT_COLUMNS]))

    def write_results(self, rows: DataFrame, *alert_names: str) -> None:
        """Upsert ``rows``: those that differ from the current results are
        appended as the newest version of their keys.

        ``alert_names``, if all rows are of these alerts, spares reading the others' results.
        """
        written = _now()
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in RESULT_SCHEMA.fields])
        if path_exists(self.spark, self.path("results")):
            current = self.results(*alert_names)
            rows = rows.join(current, [rows[c].eqNullSafe(current[c]) for c in RESULT_COLUMNS],
                             "left_anti")
        self._append(rows.withColumn("written_at", F.lit(written).cast("timestamp_ntz")), "results",
                     split_by=("alert_name",))

    # -- log -------------------------------------------------------------
    def log(self) -> DataFrame:
        return self._read("log", LOG_SCHEMA)

    def append_log(self, entries: DataFrame, names=None, times=None) -> None:
        """Append entries that are not already logged (reruns add nothing).

        ``names`` and ``times``, when given, bound the entries, so only log
        rows with those values are compared (a filter the Parquet scan uses).
        """
        new = entries.select(*LOG_SCHEMA.fieldNames())
        if path_exists(self.spark, self.path("log")):
            old = self.log()
            if names is not None:
                old = old.where(F.col("name").isin(list(names)))
            if times is not None:
                old = old.where(F.col("operation_time").isin(list(times)))
            new = new.join(old, [new[c].eqNullSafe(old[c]) for c in LOG_SCHEMA.fieldNames()],
                           "left_anti")
        self._append(new, "log")

    def log_event(self, severity: str, name: str, operation: str, data: dict,
                  at: dt.datetime) -> None:
        self.log_events([(severity, name, data)], operation, at)

    def log_events(self, events: list[tuple[str, str, dict]], operation: str, at: dt.datetime) -> None:
        """Log several ``(severity, name, data)`` entries of one operation in one write."""
        if events:
            rows = [(name, at, severity.upper(), operation, json.dumps(data, sort_keys=True))
                    for severity, name, data in events]
            self.append_log(self.spark.createDataFrame(rows, LOG_SCHEMA), {name for _, name, _ in events}, [at])


RESULT_TYPES = [("alert_name", T.StringType()), ("alert", T.StringType()),
                ("explanation", T.StringType()), ("entity", T.StringType()),
                ("date_col", T.TimestampNTZType()), ("group_cols", T.StringType()),
                ("metric", T.DoubleType()), ("is_anomaly", T.BooleanType()),
                ("is_error", T.BooleanType()), ("direction", T.StringType()),
                ("divergence", T.DoubleType()), ("population", T.DoubleType()),
                ("lower_bound", T.DoubleType()), ("upper_bound", T.DoubleType()),
                ("anomaly_probability", T.DoubleType()), ("is_filtered", T.BooleanType())]

RESULT_SCHEMA = T.StructType([T.StructField(c, t) for c, t in RESULT_TYPES])
