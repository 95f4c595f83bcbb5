"""Reports that run a job: what they return, and what they leave in the store."""

import os

import pytest
from pyspark.sql import functions as F

from vigil.operators import results
from vigil.plans import config_reports, job_runs, result_reports
from vigil.sources.alerts import AlertSet
from vigil.sources.tables import read_table


@pytest.fixture
def stores(monkeypatch):
    """The stores that the reports of a test start."""
    made, start = [], job_runs.seeded_store
    monkeypatch.setattr(job_runs, "seeded_store", lambda *a: made.append(start(*a)) or made[-1])
    return made


@pytest.fixture
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_rejected_alerts_are_logged(spark, base, stores):
    rejected = job_runs.validate_alert_config(spark, base)
    assert rows(rejected) == rows(config_reports.validate_alert_config(spark, base))
    logged = stores[0].log().where(F.col("op_data").contains("alert rejected: "))
    assert logged.count() == rejected.count() > 0


def test_merged_runs_are_stored_and_rejected_batches_logged(spark, base, stores):
    merged = job_runs.merge_detector_runs(spark, base)
    assert rows(merged) == rows(result_reports.merge_detector_runs(spark, base))
    stored = stores[0].results()
    assert stored.count() == merged.count() > 0
    feed = stored.where("is_anomaly and not is_filtered and direction is not null")
    assert feed.count() > 0 and stored.where("explanation is null").count() == 0
    bad = results.rejected_batches(read_table(spark, base, "detector_runs")).count()
    assert stores[0].log().where(F.col("op_data").contains("batch rejected")).count() == bad > 0


def test_new_points_are_scored_against_stored_forecasts(spark, base, stores):
    new = job_runs.detect_new_points(spark, base)
    ahead = stores[0].spark.read.parquet(stores[0].path("bands")).where("not in_sample")
    known = new.join(ahead.select("group_cols", "date_col"), ["group_cols", "date_col"], "left_semi")
    assert new.where("is_anomaly is not null").count() == known.where("metric is not null").count()


def test_band_coverage_of_every_alert_with_series(spark, base, stores):
    found = job_runs.forecast_band_coverage(spark, base)
    bands = spark.read.parquet(stores[0].path("bands")).where("in_sample")
    trained = {r.model_name for r in bands.select("model_name").distinct().collect()}
    names = {r.alert_name for r in found.select("alert_name").distinct().collect()}
    assert names == {a.alert_name for a in AlertSet(spark, base).runnable if a.model_name in trained}
    assert len(names) > 5 and found.where("outside > points or outside_share > 1").count() == 0
