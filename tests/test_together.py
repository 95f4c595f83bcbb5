"""Alerts of one source are trained and scored together; one that fails doesn't stop the others."""

import datetime as dt
from dataclasses import fields

from pyspark.sql import functions as F

from vigil.jobs import models as model_jobs
from vigil.jobs import scoring as scoring_jobs
from vigil.jobs.store import Store
from vigil.operators import series
from vigil.session import fresh_folder
from vigil.sources.config import ALERT_SCHEMA, Alert


def folder(spark, *alerts):
    """A folder with daily sales of two zones, invented for the test, and alerts on them."""
    base = fresh_folder(spark, "tests")
    rows = [(zone, dt.datetime(2024, 1, 1) + dt.timedelta(days=i), level + i % 5, "a source column")
            for zone, level in (("north", 50.0), ("a:b", 70.0)) for i in range(60)]
    spark.createDataFrame(rows, "zone string, at timestamp_ntz, sold double, granularity string").write.parquet(
        f"{base}/sales.parquet")
    common = {"type": "arima", "table": "sales", "ml_columns": "sold", "grouping_columns": "zone", "date_column": "at",
              "train_window_days": 60}
    spark.createDataFrame([tuple({**common, **a}.get(f.name) for f in ALERT_SCHEMA.fields) for a in alerts],
                          ALERT_SCHEMA).write.parquet(f"{base}/alert_defs.parquet")
    return base


def test_only_the_alerts_that_fail_go_without_result(spark):
    base = folder(spark, {"alert": "Good", "entity_column": "zone"},
                  {"alert": "Also good", "anomaly_threshold": 0.5, "entity_column": "granularity"},
                  {"alert": "Unknown steps", "granularity": "FORTNIGHTLY"},
                  {"alert": "Bad check", "error_check": "no_such_column > 1"})
    store = Store(spark, fresh_folder(spark, "store"))
    trained = model_jobs.create_models(spark, base, store, as_of="2024-02-20").collect()
    assert sorted(r.outcome for r in trained) == ["ERROR", "INFO", "INFO", "INFO"]
    outcomes = {r.alert: r for r in scoring_jobs.update_anomalies(spark, base, store, "2024-03-01").collect()}
    assert {name: r.outcome for name, r in outcomes.items()} == {
        "Good": "INFO", "Also good": "INFO", "Unknown steps": "ERROR", "Bad check": "ERROR"}
    assert "no stored model" in outcomes["Unknown steps"].message

    found = store.results().groupBy("alert").agg(F.count("*").alias("n"), F.collect_set("group_cols").alias("series"),
                                                 F.collect_set("entity").alias("entities")).collect()
    found = {r.alert: r for r in found}
    assert set(found) == {"Good", "Also good"} and found["Good"].n == outcomes["Good"].points
    # Both alerts share one model, but not the threshold or the entity.
    assert sorted(found["Good"].series) == sorted(found["Good"].entities) == ["a:b", "north"]
    assert found["Also good"].entities == ["a source column"]
    width = F.avg(F.col("upper_bound") - F.col("lower_bound"))
    widths = {r.alert: r.w for r in store.results().groupBy("alert").agg(width.alias("w")).collect()}
    assert widths["Also good"] < widths["Good"]

    counted = {r.alert: r for r in scoring_jobs.unscored_points(spark, base, store).collect()}
    assert counted["Good"].unscored == counted["Good"].points - found["Good"].n
    assert counted["Unknown steps"].unscored == counted["Unknown steps"].points == 120


def alerts_on_text(*names):
    common = {f.name: None for f in fields(Alert)}
    return [Alert(**{**common, "alert_name": name, "ml_columns": ["sold"], "metric": "sold", "grouping_columns": ["zone"],
                     "date_column": "day", "train_window_days": 30, "granularity": "DAILY"}) for name in names]


def test_a_time_is_read_from_text_once_for_all_alerts(spark):
    source = spark.createDataFrame([("north", "2024-01-05", 5.0)], "zone string, day string, sold double")
    source = source.union(source).repartition(2)
    rows = series.rows_of_alerts(source, alerts_on_text("a", "b", "c"), whole_history=True)
    assert rows.count() == 6
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1


def test_spans_leave_out_rows_before_they_are_repeated(spark):
    source = spark.createDataFrame([("north", f"2024-01-{day:02d}", 5.0) for day in range(1, 11)],
                                   "zone string, day string, sold double")
    spans = {"a": (dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 5)), "b": (dt.datetime(2024, 1, 10), dt.datetime(2024, 1, 11))}
    rows = series.rows_of_alerts(source, alerts_on_text("a", "b", "c"), whole_history=True, spans=spans)
    assert sorted((r.alert_name, r.date_col.day) for r in rows.collect()) == [("a", 3), ("a", 4), ("b", 10)]


def test_rows_are_repeated_by_the_numbers_of_their_alerts(spark):
    source = spark.createDataFrame([("north", "2024-01-05", 5.0), ("south", None, 6.0)], "zone string, day string, sold double")
    rows = series.rows_of_alerts(source.repartition(2), alerts_on_text("a", "b", "c"))
    assert sorted((r.alert_name, r.group_cols, r.metric) for r in rows.collect()) == [(name, "north", 5.0) for name in "abc"]
    assert "Generate explode([0,1,2])" in rows._jdf.queryExecution().optimizedPlan().toString()


def test_the_window_of_a_single_alert_reaches_into_its_query(spark):
    sales = spark.createDataFrame([("north", dt.date(2024, month, 5), 5.0) for month in (1, 2, 3, 3)],
                                  "zone string, day date, sold double").repartition(2)
    rows = series.rows_of_alerts(sales.groupBy("zone", "day").agg(F.sum("sold").alias("sold")), alerts_on_text("a"))
    assert sorted((r.date_col.month, r.metric) for r in rows.collect()) == [(2, 5.0), (3, 10.0)]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    before_grouping = plan.split("Aggregate [zone", 1)[1].splitlines()
    assert any("Filter" in line and "scalar-subquery" in line for line in before_grouping)
