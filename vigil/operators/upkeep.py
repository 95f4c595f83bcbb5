"""Model upkeep read from the operation log and the model catalog.

The log is the only record of training: a model is fresh while its last
successful ``model_train`` entry is younger than the alert's retrain
interval.  All operators are aggregations over the log, which grows by a few
rows per alert and run; they shuffle on the model or alert name only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.parsing import json_field
from vigil.functions.timeparts import micros
from vigil.sources.config import parse_settings, settings_match

TRAIN_OP = "model_train"
UPDATE_OP = "anomaly_update"


def last_trained(log: DataFrame) -> DataFrame:
    """Latest successful training time per model name."""
    return (log.where((F.col("operation") == TRAIN_OP) & (F.col("severity") != "ERROR"))
            .select(json_field(F.col("op_data"), "model_name").alias("model_name"),
                    "operation_time")
            .where(F.col("model_name").isNotNull())
            .groupBy("model_name")
            .agg(F.max("operation_time").alias("last_trained")))


def train_failures(log: DataFrame) -> DataFrame:
    """Every distinct failed training with its model and message."""
    return (log.where((F.col("operation") == TRAIN_OP) & (F.col("severity") == "ERROR"))
            .dropDuplicates()
            .select("name", "operation_time",
                    json_field(F.col("op_data"), "model_name").alias("model_name"),
                    json_field(F.col("op_data"), "message").alias("message")))


def run_health(log: DataFrame) -> DataFrame:
    """Per alert: scoring runs, errors, last run, last error and its message."""
    upd = log.where(F.col("operation") == UPDATE_OP).dropDuplicates()
    info_t = F.when(F.col("severity") == "INFO", F.col("operation_time"))
    err_t = F.when(F.col("severity") == "ERROR", F.col("operation_time"))
    per_name = upd.groupBy("name").agg(
        F.count_distinct(info_t).alias("runs"),
        F.count_distinct(err_t).alias("errors"),
        F.max(info_t).alias("last_run"),
        F.max(err_t).alias("last_error_at"),
    )
    # The message of the last error: smallest text among the entries at that
    # time.  Joined back on (name, time), so only error rows are scanned.
    msgs = (upd.where(F.col("severity") == "ERROR")
            .select("name", F.col("operation_time").alias("last_error_at"),
                    json_field(F.col("op_data"), "message").alias("message"))
            .groupBy("name", "last_error_at")
            .agg(F.min("message").alias("last_error_message")))
    out = per_name.join(msgs, ["name", "last_error_at"], "left")
    failed = (F.col("last_run").isNull()
              | (F.col("last_error_at").isNotNull() & (F.col("last_error_at") >= F.col("last_run"))))
    return out.select("name", "runs", "errors", "last_run", "last_error_at",
                      "last_error_message", failed.alias("last_run_failed"))


def model_age(catalog: DataFrame, log: DataFrame, as_of) -> DataFrame:
    """Per stored model: trainings, failures, last success and age in days."""
    train = (log.where(F.col("operation") == TRAIN_OP).dropDuplicates()
             .select(json_field(F.col("op_data"), "model_name").alias("model_name"),
                     "severity", "operation_time")
             .where(F.col("model_name").isNotNull()))
    ok = F.col("severity") != "ERROR"
    stats = train.groupBy("model_name").agg(
        F.count(F.when(ok, 1)).alias("trainings"),
        F.count(F.when(F.col("severity") == "ERROR", 1)).alias("failures"),
        F.max(F.when(ok, F.col("operation_time"))).alias("last_trained"))
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    age_seconds = micros(as_of_ts) - micros(F.col("last_trained"))
    return (catalog.select("model_name").join(stats, "model_name", "left")
            .select("model_name",
                    F.coalesce("trainings", F.lit(0)).cast("bigint").alias("trainings"),
                    F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
                    "last_trained",
                    F.floor(age_seconds / F.lit(86_400_000_000)).cast("bigint").alias("age_days")))


def matching_models(alerts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pairs of alert and stored model with equal training settings.

    The join is an equi-join on null-safe settings keys, so it is planned as
    a hash or sort-merge join, never a cartesian product.
    """
    cat = catalog.select("model_name", "created_at",
                         parse_settings(F.col("settings")).alias("stored"))
    a = alerts.select("alert_name", "alert", "retrain_interval_days",
                      F.col("settings").alias("current"))
    return a.join(cat, settings_match(F.col("current"), F.col("stored")), "inner")


def refit_needed(alerts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Alerts whose current settings match no stored model."""
    cat = catalog.select(parse_settings(F.col("settings")).alias("stored"))
    return (alerts.join(cat, settings_match(F.col("settings"), F.col("stored")), "left_anti")
            .select("alert_name", "alert"))


def unused_models(catalog: DataFrame, alerts: DataFrame) -> DataFrame:
    """Stored models whose settings no current alert uses."""
    cat = catalog.select("model_name", "created_at",
                         parse_settings(F.col("settings")).alias("stored"))
    cur = alerts.select(F.col("settings").alias("current"))
    return (cat.join(cur, settings_match(F.col("stored"), F.col("current")), "left_anti")
            .select("model_name", "created_at"))


def alerts_last_trained(alerts: DataFrame, catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Latest successful training per alert, over all stored models with its settings."""
    return (matching_models(alerts, catalog)
            .join(last_trained(log), "model_name", "inner")
            .groupBy("alert_name").agg(F.max("last_trained").alias("last_trained")))


def stale_alerts(alerts: DataFrame, catalog: DataFrame, log: DataFrame, as_of) -> DataFrame:
    """Alerts never trained successfully, or past their retrain interval."""
    trained = alerts_last_trained(alerts, catalog, log)
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    expired = (F.col("retrain_interval_days").isNotNull()
               & (F.col("last_trained") + F.make_dt_interval(F.col("retrain_interval_days"))
                  < as_of_ts))
    return (alerts.select("alert_name", "alert", "retrain_interval_days")
            .join(trained, "alert_name", "left")
            .where(F.col("last_trained").isNull() | expired)
            .select("alert_name", "alert", "last_trained"))
