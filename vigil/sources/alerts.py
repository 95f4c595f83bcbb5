"""Which alerts can run: validation against the available sources.

A broken alert (no name, a repeated name, a missing field, a source that
does not exist or lacks the named columns) is reported and skipped; every
other alert proceeds.  Checks run on the driver over the bounded config
table, and only analyse source plans - no metric row is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.sources.config import (ALERT_SCHEMA, SCORED_TYPE, Alert, read_alert_sheet,
                                  resolve_config, with_identity)
from vigil.sources.tables import METRIC_SOURCES, Catalog

REJECTION_SCHEMA = T.StructType([
    T.StructField("alert", T.StringType()),
    T.StructField("alert_name", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def load_config(spark: SparkSession, base: str) -> DataFrame:
    """Resolved alert rows of the folder's ``alert_defs`` table."""
    return resolve_config(read_alert_sheet(spark, f"{base.rstrip('/')}/alert_defs.parquet"))


def rejection_reason(alert: Alert, duplicates: set, catalog: Catalog) -> str | None:
    if alert.alert is None:
        return "missing_name"
    if alert.alert in duplicates:
        return "duplicate_name"
    if (alert.source_table is None or alert.ml_columns is None or not alert.ml_columns
            or alert.date_column is None or alert.train_window_days is None):
        return "missing_field"
    try:
        source = catalog.source(alert.source_table)
    except LookupError:
        return "unknown_table"
    names = {c.lower() for c in source.columns}
    wanted = [alert.metric] + list(alert.grouping_columns or [])
    if any(n is None or n.lower() not in names for n in wanted):
        return "unknown_column"
    return None


def by_source(alerts: list[Alert]) -> dict[str, list[Alert]]:
    """Alerts grouped by the text of their source, which is then read once for all of them."""
    groups: dict[str, list[Alert]] = {}
    for alert in alerts:
        groups.setdefault(alert.source_table.strip(), []).append(alert)
    return groups


class AlertSet:
    """The resolved config of a folder, split into runnable and rejected.

    ``sheet`` (see ``read_alert_sheet``) takes the place of the folder's own alert table.
    """

    def __init__(self, spark: SparkSession, base: str, sources: list[str] | None = None,
                 sheet: DataFrame | None = None):
        self.spark = spark
        self.base = base
        self.catalog = Catalog(spark, base, sources or METRIC_SOURCES)
        self.resolved = with_identity(load_config(spark, base) if sheet is None else resolve_config(sheet))
        scored = self.resolved.where(F.col("type") == SCORED_TYPE)
        rows = [Alert.from_row(r) for r in scored.collect()]
        seen: dict[str, int] = {}
        for a in rows:
            if a.alert is not None:
                seen[a.alert] = seen.get(a.alert, 0) + 1
        duplicates = {k for k, v in seen.items() if v > 1}
        self.rejected: list[tuple[Alert, str]] = []
        self.runnable: list[Alert] = []
        for a in rows:
            reason = rejection_reason(a, duplicates, self.catalog)
            if reason:
                self.rejected.append((a, reason))
            else:
                self.runnable.append(a)
        self.scored = rows

    def rejections(self) -> DataFrame:
        data = [(a.alert, a.alert_name, reason) for a, reason in self.rejected]
        return self.spark.createDataFrame(data, REJECTION_SCHEMA)

    def runnable_frame(self) -> DataFrame:
        """Resolved rows (with identity) of the runnable alerts."""
        names = [a.alert_name for a in self.runnable]
        return self.resolved.where((F.col("type") == SCORED_TYPE)
                                   & F.col("alert_name").isin(names))

    def scored_frame(self) -> DataFrame:
        """Resolved rows of every alert typed exactly 'arima', valid or not."""
        return self.resolved.where(F.col("type") == SCORED_TYPE)

    def by_title(self, title: str, default: dict | None = None) -> Alert:
        """The alert with this display name.

        Scored alerts come first; a row of another or no type is used next
        (a report may describe an alert that is paused); ``default`` settings
        are used when the sheet has no such row at all.
        """
        for a in self.scored:
            if a.alert == title:
                return a
        sheet = read_alert_sheet(self.spark, f"{self.base.rstrip('/')}/alert_defs.parquet")
        rows = (with_identity(resolve_config(sheet, keep_untyped=True))
                .where(F.col("alert") == title).limit(1).collect())
        if rows:
            return Alert.from_row(rows[0])
        if default is not None:
            frame = self.spark.createDataFrame([tuple(default.get(f.name) for f in ALERT_SCHEMA.fields)],
                                               ALERT_SCHEMA)
            return Alert.from_row(with_identity(resolve_config(frame, keep_untyped=True)).first())
        raise KeyError(title)
