"""Runs of the batch jobs over a folder of tables.

Each function starts a fresh model store in the cluster's shared folder
(``spark.checkpoint.dir``), seeds it with the folder's model catalog and
operation log, runs the job at ``REPORT_AS_OF`` and returns what the job
produced.  The automatic-model reports train into such a store and read the
models and bands back from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.jobs import models as model_jobs
from vigil.jobs import scoring as scoring_jobs
from vigil.jobs.store import Store
from vigil.operators import rescoring, series
from vigil.operators import scoring as scoring_ops
from vigil.operators import results as res_ops
from vigil.session import fresh_folder, materialize, shared_root
from vigil.plans import result_reports
from vigil.plans.series_reports import REPORT_ALERTS
from vigil.sources.alerts import AlertSet
from vigil.sources.tables import read_table
from vigil.streaming.incremental import rejection_log

REPORT_AS_OF = "2024-07-01 00:00:00"
MODEL_ALERT = "Revenue by zone and channel"


def seeded_store(spark: SparkSession, base: str) -> Store:
    shared_root(spark)
    store = Store(spark, fresh_folder(spark, "store"))
    return store.seed(read_table(spark, base, "model_catalog"), read_table(spark, base, "op_log"))


def retrain_stale_models(spark: SparkSession, base: str) -> DataFrame:
    """Refit every stale alert's model and log each outcome."""
    store = seeded_store(spark, base)
    return model_jobs.retrain_stale_models(spark, base, store, REPORT_AS_OF)


def create_models(spark: SparkSession, base: str) -> DataFrame:
    """Train every runnable alert's model that has no stored bands yet."""
    store = seeded_store(spark, base)
    return model_jobs.create_models(spark, base, store, as_of=REPORT_AS_OF)


def nightly_retrain_and_update(spark: SparkSession, base: str) -> DataFrame:
    """Refit stale models, train models that have no stored bands yet, then
    rescore every alert; returns the results table."""
    store = seeded_store(spark, base)
    model_jobs.retrain_stale_models(spark, base, store, REPORT_AS_OF)
    model_jobs.create_models(spark, base, store, as_of=REPORT_AS_OF)
    scoring_jobs.update_anomalies(spark, base, store, REPORT_AS_OF)
    return store.results()


def update_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Score every runnable alert with its stored model; returns the results table.

    Models without stored bands are trained first, so every alert has one.
    """
    store = seeded_store(spark, base)
    model_jobs.create_models(spark, base, store, as_of=REPORT_AS_OF)
    scoring_jobs.update_anomalies(spark, base, store, REPORT_AS_OF)
    return store.results()


def unscored_new_points(spark: SparkSession, base: str) -> DataFrame:
    """Per alert, current points that no stored forecast covers."""
    store = seeded_store(spark, base)
    model_jobs.create_models(spark, base, store, as_of=REPORT_AS_OF)
    return scoring_jobs.unscored_points(spark, base, store)


def drop_unused_models(spark: SparkSession, base: str) -> DataFrame:
    """Remove stored models no current alert uses; returns the removed models."""
    store = seeded_store(spark, base)
    return model_jobs.prune_models(spark, base, store, REPORT_AS_OF)


def append_operation_log(spark: SparkSession, base: str) -> DataFrame:
    """Append one ERROR entry per rejected scoring batch; returns the entries."""
    store = seeded_store(spark, base)
    entries = rejection_log(res_ops.rejected_batches(read_table(spark, base, "detector_runs")))
    entries = entries.transform(materialize)
    store.append_log(entries)
    return entries


def validate_alert_config(spark: SparkSession, base: str) -> DataFrame:
    """Alerts that cannot run, with the reason; each is logged as an ERROR."""
    store = seeded_store(spark, base)
    rejected = AlertSet(spark, base).rejections().transform(materialize)
    store.append_log(rejected.select(
        F.coalesce("alert_name", F.lit("")).alias("name"),
        F.lit(REPORT_AS_OF).cast("timestamp_ntz").alias("operation_time"),
        F.lit("ERROR").alias("severity"), F.lit(scoring_jobs.UPDATE_OP).alias("operation"),
        F.to_json(F.struct(F.concat(F.lit("alert rejected: "), "reason").alias("message"), "alert"))
        .alias("op_data")))
    return rejected


def _write_explained(store: Store, classified: DataFrame, alerts: AlertSet) -> None:
    explained = res_ops.explain_results(classified, alerts.scored)
    store.write_results(explained.withColumn("entity", F.lit(None).cast("string")))


def merge_detector_runs(spark: SparkSession, base: str) -> DataFrame:
    """Replay the stored scoring runs into the results table, classified and
    explained, and log each rejected batch; returns the merged scores."""
    store, alerts = seeded_store(spark, base), AlertSet(spark, base)
    merged = result_reports.merged_results(spark, base).transform(materialize)
    _write_explained(store, res_ops.classify_results(merged, alerts.scored), alerts)
    store.append_log(rejection_log(res_ops.rejected_batches(read_table(spark, base, "detector_runs"))))
    return merged


def rescore_after_refit(spark: SparkSession, base: str) -> DataFrame:
    """Score the stored results again with each alert's newest bands and write them
    back; results that no band covers stay as they are.  Returns the rescored rows."""
    store, alerts = seeded_store(spark, base), AlertSet(spark, base)
    merged = result_reports.merged_results(spark, base).transform(materialize)
    _write_explained(store, res_ops.classify_results(merged, alerts.scored), alerts)
    rescored = rescoring.rescore(merged, read_table(spark, base, "model_bands"), alerts.runnable).transform(materialize)
    _write_explained(store, rescored, alerts)
    return rescored.select(*res_ops.RESULT_KEY, "metric", "lower_bound", "upper_bound", "anomaly_probability", "is_anomaly",
                           "direction", "divergence", "is_error", "is_filtered", "change")


# ------------------------------------------------- automatic model reports

def _trained(spark, base, title=MODEL_ALERT):
    """Train one alert's model into a store; return its alerts, alert, models and bands."""
    store = seeded_store(spark, base)
    alerts = AlertSet(spark, base)
    alert = alerts.by_title(title, REPORT_ALERTS.get(title))
    version, _ = model_jobs.train_together(alerts, store, [alert], REPORT_AS_OF)
    return (alerts, alert, store.models(alert.model_name, version).drop("model_name", "version"),
            store.bands(alert.model_name, version).drop("model_name", "version"))


def fit_auto_arima(spark: SparkSession, base: str) -> DataFrame:
    """One automatically chosen seasonal ARIMA per training series of the alert,
    fitted without the recurring holiday effects of the alert's region."""
    return _trained(spark, base)[2]


def detect_in_sample(spark: SparkSession, base: str) -> DataFrame:
    """Training points outside the fitted band at the alert's threshold."""
    _, alert, _, bands = _trained(spark, base)
    return scoring_ops.detect_in_sample(bands, alert.anomaly_threshold)


def detect_new_points(spark: SparkSession, base: str) -> DataFrame:
    """Current points after the training cut scored against stored forecasts.

    Points are the per-step means the model was fitted on; unknown series and
    times beyond the horizon stay unscored (NULL ``is_anomaly``).
    """
    alerts, alert, models, bands = _trained(spark, base)
    cut = F.lit(REPORT_AS_OF).cast("timestamp_ntz") - F.make_dt_interval(
        F.lit(int(alert.backfill_days or 0)))
    rows = series.alert_series(alerts.catalog.source(alert.source_table), alert)
    new = scoring_jobs.on_model_steps(rows.where(F.col("date_col") >= cut), models)
    return scoring_ops.detect_new(bands, scoring_jobs.step_points(new), alert.anomaly_threshold)


def forecast_band_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per runnable alert and series, the share of training points outside
    their band against what the alert's threshold promises."""
    store = seeded_store(spark, base)
    model_jobs.create_models(spark, base, store, as_of=REPORT_AS_OF)
    alerts = AlertSet(spark, base)
    stored = scoring_jobs.stored_models(store, alerts)
    per_alert = [scoring_ops.band_coverage(store.bands(*stored[a.alert_name]), a.anomaly_threshold)
                 .select(F.lit(a.alert_name).alias("alert_name"), "*")
                 for a in alerts.runnable if a.alert_name in stored]
    empty = spark.createDataFrame([], "alert_name string, group_cols string, points long, "
                                      "outside long, outside_share double, expected_share double")
    return reduce(DataFrame.unionByName, per_alert, empty)
