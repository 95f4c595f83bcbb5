"""Reports on alert definitions, stored models and the operation log.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame.  ``REPORT_AS_OF`` is the evaluation time of the packaged
reports: midnight after the last complete metric day of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import upkeep
from vigil.sources.alerts import AlertSet, load_config
from vigil.sources.tables import read_table

REPORT_AS_OF = "2024-07-01 00:00:00"


def load_alert_config(spark: SparkSession, base: str) -> DataFrame:
    """The alert sheet resolved: hashed names, column lists and defaults."""
    return load_config(spark, base)


def validate_alert_config(spark: SparkSession, base: str) -> DataFrame:
    """Scored alerts that cannot run, with the first failing check."""
    return AlertSet(spark, base).rejections()


def alert_model_identity(spark: SparkSession, base: str) -> DataFrame:
    """Model name of every runnable alert, a fingerprint of its settings."""
    return AlertSet(spark, base).runnable_frame().select("alert_name", "model_name")


def config_refit_needed(spark: SparkSession, base: str) -> DataFrame:
    """Runnable alerts whose settings match no stored model."""
    alerts = AlertSet(spark, base).runnable_frame()
    return upkeep.refit_needed(alerts, read_table(spark, base, "model_catalog"))


def drop_old_models(spark: SparkSession, base: str) -> DataFrame:
    """Stored models that no current scored alert uses (pruning candidates)."""
    alerts = AlertSet(spark, base).scored_frame()
    return upkeep.unused_models(read_table(spark, base, "model_catalog"), alerts)


def last_trained(spark: SparkSession, base: str) -> DataFrame:
    """Latest successful training time of each model."""
    return upkeep.last_trained(read_table(spark, base, "op_log"))


def stale_models(spark: SparkSession, base: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Runnable alerts whose model must be refit at ``as_of``."""
    alerts = AlertSet(spark, base).runnable_frame()
    return upkeep.stale_alerts(alerts, read_table(spark, base, "model_catalog"),
                               read_table(spark, base, "op_log"), as_of)


def model_train_failures(spark: SparkSession, base: str) -> DataFrame:
    """Every failed training with its model and error message."""
    return upkeep.train_failures(read_table(spark, base, "op_log"))


def alert_run_health(spark: SparkSession, base: str) -> DataFrame:
    """Per alert, the state of its scoring runs."""
    return upkeep.run_health(read_table(spark, base, "op_log"))


def model_age_report(spark: SparkSession, base: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Per stored model: trainings, failures, last success and age."""
    return upkeep.model_age(read_table(spark, base, "model_catalog"),
                            read_table(spark, base, "op_log"), as_of)
