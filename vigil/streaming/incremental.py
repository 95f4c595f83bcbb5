"""Structured Streaming jobs that keep reports current as rows arrive.

Every job reads a stream of Parquet files, processes each micro-batch with
``foreachBatch`` and keeps its progress in a checkpoint, so a restart
resumes after the last committed batch.  Outputs are append-only event
tables tagged with the batch id; the current state is the latest event per
key (``current``).  Replaying a batch after a stop appends identical events,
which changes nothing: no batch is lost or counted twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.operators import lines as line_ops
from vigil.operators import results as res_ops
from vigil.operators import upkeep
from vigil.jobs.store import LOG_SCHEMA
from vigil.session import materialize


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception:
        return False


def current(spark: SparkSession, events_path: str, key: list[str], values: list[str]) -> DataFrame:
    """Latest event per key of an append-only event table."""
    ev = spark.read.parquet(events_path)
    return (ev.groupBy(*key).agg(F.max(F.struct("batch_id", *values)).alias("e"))
            .select(*key, *[F.col(f"e.{v}").alias(v) for v in values]))


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------- shop revenue

SHOP_VALUES = ["revenue", "orders", "lines"]


def daily_shop_revenue(spark: SparkSession, lines_stream: DataFrame, state: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-shop daily revenue current while order lines stream in.

    Each batch stores its not-yet-seen lines (de-duplicated on ``line_id``
    against the stored lines of the same sale days) and recomputes the affected
    shop days from all their stored lines, so late lines land in their sale
    day.  Of the stored lines only the partitions of the batch's days are read.
    """
    seen = f"{state}/lines"
    events = f"{state}/daily"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Spark prunes partitions neither for an anti-join nor by rows without
            # a filter of their own, so the few days are given as values.
            days = [r.day for r in batch.select(F.to_date("ts").alias("day")).distinct().collect() if r.day]
            rows = batch.dropDuplicates(["line_id"]).withColumn("day", F.to_date("ts"))
            if _exists(spark, seen):
                old = spark.read.parquet(seen).where(F.col("day").isin(days)).select("day", "line_id")
                rows = rows.join(old, ["day", "line_id"], "left_anti")
            rows.write.mode("append").partitionBy("day").parquet(seen)
        finally:
            batch.unpersist()
        stored = spark.read.parquet(seen).where(F.col("day").isin(days))
        daily = line_ops.shop_daily_revenue(stored.drop("day"))
        daily.withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("append").parquet(events)

    needed = lines_stream.select("line_id", "order_id", "shop_id", "ts", "amount")
    return _run(needed, handle, checkpoint, available_now)


def daily_shop_revenue_current(spark: SparkSession, state: str) -> DataFrame:
    return current(spark, f"{state}/daily", ["shop_id", "day"], SHOP_VALUES)


# ------------------------------------------------------ detector runs

RUN_VALUES = ["metric", "population", "is_anomaly", "lower_bound", "upper_bound",
              "anomaly_probability"]


def merge_runs(spark: SparkSession, runs_stream: DataFrame, state: str, checkpoint: str,
               available_now: bool = True) -> StreamingQuery:
    """Apply scoring runs to the results as they arrive.

    Each (run_at, alert_name) batch inside a micro-batch is applied or
    rejected on its own; accepted rows are appended with their run time and
    the latest successful write of each key wins, so the order in which
    batches are processed does not change the result.  Rejections are
    logged once.
    """
    accepted = f"{state}/accepted"
    log = f"{state}/log"

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = res_ops.scored_rows(batch)
        bad = res_ops.rejected_batches(batch).transform(materialize)
        ok = scored.join(bad, res_ops.BATCH, "left_anti")
        ok.withColumn("batch_id", F.col("run_at")).write.mode("append").parquet(accepted)
        entries = rejection_log(bad)
        if _exists(spark, log):
            old = spark.read.parquet(log)
            entries = entries.join(old, [entries[c].eqNullSafe(old[c]) for c in LOG_SCHEMA.fieldNames()],
                                   "left_anti")
        entries.write.mode("append").parquet(log)

    return _run(runs_stream, handle, checkpoint, available_now)


def merged_runs_current(spark: SparkSession, state: str) -> DataFrame:
    cur = current(spark, f"{state}/accepted", res_ops.RESULT_KEY, RUN_VALUES + ["run_at"])
    return cur.withColumnRenamed("run_at", "last_run_at")


def rejection_log(bad_batches: DataFrame) -> DataFrame:
    """One ERROR ``anomaly_update`` log entry per rejected batch."""
    msg = F.to_json(F.struct(
        F.lit("batch rejected: a key has several different scored rows").alias("message"),
        F.col("run_at").cast("string").alias("run_at")))
    return bad_batches.select(F.col("alert_name").alias("name"),
                              F.col("run_at").alias("operation_time"),
                              F.lit("ERROR").alias("severity"),
                              F.lit(upkeep.UPDATE_OP).alias("operation"),
                              msg.alias("op_data"))


# --------------------------------------------------------- alert status

STATUS_VALUES = ["runs", "errors", "last_run", "last_error_at", "last_error_message",
                 "last_run_failed"]


def alert_status(spark: SparkSession, log_stream: DataFrame, state: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Maintain each alert's scoring health as log entries stream in.

    Entries are stored once; each batch recomputes the health of the alerts
    it touched from their stored entries only.
    """
    entries = f"{state}/entries"
    board = f"{state}/status"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("operation") == upkeep.UPDATE_OP).dropDuplicates()
        if _exists(spark, entries):
            old = spark.read.parquet(entries)
            rows = rows.join(old, [rows[c].eqNullSafe(old[c]) for c in LOG_SCHEMA.fieldNames()],
                             "left_anti")
        rows.write.mode("append").parquet(entries)
        names = batch.where(F.col("operation") == upkeep.UPDATE_OP).select("name").distinct()
        touched = spark.read.parquet(entries).join(names, "name", "left_semi")
        upkeep.run_health(touched).withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("append").parquet(board)

    return _run(log_stream, handle, checkpoint, available_now)


def alert_status_current(spark: SparkSession, state: str) -> DataFrame:
    return current(spark, f"{state}/status", ["name"], STATUS_VALUES)
