"""Access to the tables alerts read: Parquet folders registered as views.

An alert's ``table`` is either a table name or a parenthesised Spark SQL
query over the registered tables.  Both resolve to a lazy DataFrame, so the
alert's own filters and projections reach the Parquet scan.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

from vigil.session import path_exists


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def table_exists(spark: SparkSession, base: str, name: str) -> bool:
    return path_exists(spark, f"{base.rstrip('/')}/{name}.parquet")


class Catalog:
    """Named source tables and saved views of one folder.

    A view's name in the session carries the folder, so that views of one
    folder are unknown to queries over another.
    """

    def __init__(self, spark: SparkSession, base: str, names: list[str]):
        self.spark = spark
        self.base = base.rstrip("/")
        self.names = [n for n in names if table_exists(spark, self.base, n)]

    def _view(self, name: str) -> str:
        return f"{name}_{hashlib.md5(self.base.encode()).hexdigest()}"

    def save_view(self, name: str, rows: DataFrame) -> None:
        """Let alerts of this folder name ``rows`` as their source, like a table."""
        if not re.fullmatch(r"\w+", name):
            raise ValueError(f"not a view name: {name!r}")
        rows.createOrReplaceTempView(self._view(name))
        if name not in self.names:
            self.names.append(name)

    def has(self, name: str) -> bool:
        return name in self.names or (re.fullmatch(r"\w+", name) is not None and (
            self.spark.catalog.tableExists(self._view(name)) or table_exists(self.spark, self.base, name)))

    def _query(self, text: str) -> DataFrame:
        """Run a query in which the names of this folder's tables mean just these."""
        known = [n for n in self.names if re.search(rf"\b{n}\b", text, re.IGNORECASE)]
        for name in known:
            if table_exists(self.spark, self.base, name):
                # Read anew each time: the table may have new files.
                self.save_view(name, read_table(self.spark, self.base, name))
        tables = ", ".join(f"{n} as (select * from {self._view(n)})" for n in known)
        return self.spark.sql(f"with {tables} select * from ({text})" if known else text)

    def source(self, table_text: str) -> DataFrame:
        """Resolve an alert's ``table`` text to a DataFrame.

        Raises ``LookupError`` when the text names no table and is not a
        query that Spark can analyse.
        """
        text = (table_text or "").strip()
        try:
            if text.startswith("(") and text.endswith(")"):
                return self._query(text[1:-1])
            if self.has(text):
                stored = table_exists(self.spark, self.base, text)
                return read_table(self.spark, self.base, text) if stored else self.spark.table(self._view(text))
            if text and self.spark.catalog.tableExists(text):
                return self.spark.table(text)
        except AnalysisException as err:
            raise LookupError(f"source does not run: {err}") from err
        raise LookupError(f"unknown table {text!r}")


# The tables an alert may name as its source.
METRIC_SOURCES = ["shop_daily", "order_lines", "sku_sales"]
