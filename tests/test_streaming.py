"""Stream scoring against batch scoring of the same table, and after a failure; streamed shop revenue."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from vigil.jobs import models as model_jobs
from vigil.jobs import scoring as scoring_jobs
from vigil.jobs.store import Store
from vigil.session import fresh_folder
from vigil.sources.alerts import AlertSet
from vigil.sources.config import ALERT_SCHEMA
from vigil.sources.tables import read_table
from vigil.streaming import incremental
from vigil.streaming.scoring import score_new_points


def test_streamed_rows_are_scored_on_the_steps_of_the_model(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="vigil-stream-")
    store, alerts = Store(spark, f"{folder}/store"), AlertSet(spark, base)
    chosen = {}
    for alert in alerts.runnable:
        if alert.source_table.strip() == "shop_daily":
            chosen.setdefault(alert.granularity.upper(), alert)
    assert {"DAILY", "WEEKLY", "MONTHLY"} <= set(chosen)
    names = [a.alert_name for a in chosen.values()]
    model_jobs.create_models(spark, base, store, as_of="2024-07-01 00:00:00", alert_names=names)

    # Rows of one week, month or day arrive in different batches.
    loads = read_table(spark, base, "shop_daily")
    loads.repartition(2).write.parquet(f"{folder}/loads")
    stream = spark.readStream.schema(loads.schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/loads")
    score_new_points(spark, base, store, stream, f"{folder}/checkpoint").awaitTermination()

    models = scoring_jobs.stored_models(store, alerts)
    for alert in chosen.values():
        expected = scoring_jobs.alert_updates(alerts, store, [alert], models).where(F.col("is_anomaly").isNotNull())
        key = ["group_cols", "date_col", F.round("metric", 6).alias("metric"), "is_anomaly"]
        found = store.results(alert.alert_name).select(key).collect()
        assert found and sorted(found) == sorted(expected.select(key).collect())


def test_a_failed_alert_is_scored_after_a_restart(spark):
    base = fresh_folder(spark, "tests")
    rows = [("north", dt.datetime(2024, 1, 1) + dt.timedelta(days=i), 50.0 + i % 5, 0) for i in range(60)]
    schema = "zone string, at timestamp_ntz, sold double, visits int"
    table = spark.createDataFrame(rows, schema)
    table.write.parquet(f"{base}/sales.parquet")
    alert = {"type": "arima", "alert": "Sales", "table": "sales", "ml_columns": "sold", "grouping_columns": "zone",
             "date_column": "at", "train_window_days": 60, "population_col": "visits", "error_check": "metric / population > 5"}
    spark.createDataFrame([tuple(alert.get(f.name) for f in ALERT_SCHEMA.fields)], ALERT_SCHEMA).write.parquet(
        f"{base}/alert_defs.parquet")
    store = Store(spark, fresh_folder(spark, "store"))
    model_jobs.create_models(spark, base, store, as_of="2024-02-20")

    class Broken(Store):
        def write_results(self, *_):
            raise OSError("made up: no room")

    def run(target):
        stream = spark.readStream.schema(schema).parquet(f"{base}/sales.parquet")
        score_new_points(spark, base, target, stream, checkpoint, "sales").awaitTermination()

    checkpoint = fresh_folder(spark, "stream")
    with pytest.raises(StreamingQueryException):
        run(Broken(spark, store.root))
    assert store.results().count() == 0
    run(store)
    # Without visits the owner's check divides by zero, which marks no error.
    assert store.results().where("not is_error").count() >= 59


def test_streamed_revenue_reads_each_line_once_and_no_other_days(spark, tmp_path):
    schema = "line_id long, order_id long, shop_id long, ts timestamp_ntz, amount double"
    first, ninth = dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 9, 12)
    state = f"{tmp_path}/state"

    def arrive(rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/lines")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/lines")
        query = incremental.daily_shop_revenue(spark, stream, state, f"{state}/_checkpoint")
        query.awaitTermination()
        return sum(p["numInputRows"] for p in query.recentProgress)

    assert arrive([(1, 1, 7, first, 2.5), (1, 1, 7, first, 2.5), (2, 1, 7, first, None), (3, 2, 7, ninth, 4.0),
                   (4, 3, 7, None, 8.0), (5, 4, None, first, 1.0)]) == 6
    # Made up for the test: the stored lines of a day that gets no new ones can't be read.
    for file in (tmp_path / "state/lines/day=2024-01-09").glob("*.parquet"):
        file.write_bytes(b"not a table")
    assert arrive([(1, 1, 7, first, 2.5), (6, 5, 7, first, 1.25)]) == 2
    assert arrive([]) == 0
    found = incremental.daily_shop_revenue_current(spark, state).collect()
    assert sorted((r.shop_id or 0, r.day.day, r.revenue, r.orders, r.lines) for r in found) == [
        (0, 1, 1.0, 1, 1), (7, 1, 3.75, 2, 3), (7, 9, 4.0, 1, 1)]
