"""Two-run lifecycle of the model store on the sf0.001 tables: train, score,
rerun, retrain and prune, with one alert broken on purpose."""

import os
import tempfile

from pyspark.sql import functions as F

from vigil.jobs import models as model_jobs
from vigil.jobs import scoring as scoring_jobs
from vigil.jobs.store import Store
from vigil.sources.alerts import AlertSet
from vigil.sources.tables import read_table

AS_OF = "2024-07-01 00:00:00"


def test_lifecycle(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="vigil-store-")
    store = Store(spark, root).seed(read_table(spark, base, "model_catalog"),
                                    read_table(spark, base, "op_log"))
    seeded_log = store.log().count()

    created = model_jobs.create_models(spark, base, store, as_of=AS_OF).collect()
    runnable = AlertSet(spark, base).runnable
    assert {r.alert_name for r in created} == {a.alert_name for a in runnable}
    assert all(r.outcome in ("INFO", "ERROR") for r in created)
    trained = store.catalog().where(F.col("version").isNotNull()).count()
    assert trained == len({a.model_name for a in runnable})

    # A second create without force trains nothing.
    assert model_jobs.create_models(spark, base, store, as_of=AS_OF).count() == 0
    # Nothing is stale right after training.
    assert model_jobs.stale(spark, base, store, AS_OF).count() == 0

    out = scoring_jobs.update_anomalies(spark, base, store, AS_OF).collect()
    assert {r.alert_name for r in out} == {a.alert_name for a in runnable}
    first = sorted(map(tuple, store.results().collect()), key=repr)
    log_after = store.log().count()
    assert log_after > seeded_log
    stored_rows = spark.read.parquet(store.path("results")).count()

    # Rerunning the same run changes neither results nor log.
    scoring_jobs.update_anomalies(spark, base, store, AS_OF)
    assert sorted(map(tuple, store.results().collect()), key=repr) == first
    assert store.log().count() == log_after
    assert spark.read.parquet(store.path("results")).count() == stored_rows

    # Results keys are unique.
    res = store.results()
    assert res.count() == res.select("alert_name", "date_col", "group_cols").distinct().count()

    # Much later every alert with a retrain interval is stale again (an alert
    # without one is trained once); pruning drops models no alert uses.
    later = "2025-07-01 00:00:00"
    with_interval = [a for a in runnable if a.retrain_interval_days is not None]
    assert model_jobs.stale(spark, base, store, later).count() == len(with_interval)
    pruned = {r.model_name for r in model_jobs.prune_models(spark, base, store, AS_OF).collect()}
    current = {r.model_name for r in store.catalog().collect()}
    assert pruned and not (pruned & current)


def test_short_horizon_forces_refit(spark, data_root):
    import datetime as dt
    base = os.path.join(data_root, "sf0.001")
    store = Store(spark, tempfile.mkdtemp(prefix="vigil-store-"))
    alert = AlertSet(spark, base).runnable[0]
    at = dt.datetime(2024, 6, 30)
    needed = model_jobs.horizon_steps(alert)
    # A fresh, successful training whose stored horizon is too short.
    store.register_model(alert.model_name, alert.settings_json, 1, needed - 1, "v1", at)
    store.log_event("INFO", alert.alert_name, "model_train",
                    {"model_name": alert.model_name, "query": alert.settings_json}, at)
    stale = {r.alert_name for r in model_jobs.stale(spark, base, store, AS_OF).collect()}
    assert alert.alert_name in stale
    store.register_model(alert.model_name, alert.settings_json, 1, needed, "v2", at)
    stale = {r.alert_name for r in model_jobs.stale(spark, base, store, AS_OF).collect()}
    assert alert.alert_name not in stale
