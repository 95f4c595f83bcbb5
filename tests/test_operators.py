"""Edge cases of the operators on small rows built here."""

import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import functions as F

from vigil.functions import classify
from vigil.functions.stats import anomaly_probability, band_columns, band_z
from vigil.operators import gaps, results, sampling, series, upkeep
from vigil.sources.config import ALERT_SCHEMA, conform_sheet, resolve_config, with_identity


def d(s):
    return dt.date.fromisoformat(s)


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_config_resolution_and_model_identity(spark):
    rows = [("arima", "daily_sales", "sales", "amount, visits", "zone; channel", "day", 3, "0.1"),
            ("arima", "signups", "sales", "visits", "zone", "day", 30, "n/a"),
            (None, "draft", "sales", "amount", "zone", "day", 30, None)]
    raw = spark.createDataFrame(rows, "type string, alert string, table string, ml_columns string, "
                                      "grouping_columns string, date_column string, "
                                      "train_window_days bigint, minimal_divergence string")
    cfg = with_identity(resolve_config(conform_sheet(raw)))
    got = {r.alert: r for r in cfg.collect()}
    assert set(got) == {"daily_sales", "signups"}
    a = got["daily_sales"]
    assert a.alert_name == "771a1edd10e6e9bf964a0d172d1a76f3505c65f8"
    assert a.ml_columns == ["amount", "visits"] and a.metric == "amount"
    assert a.grouping_columns == ["zone", "channel"]
    assert (a.region, a.granularity, a.backfill_days) == ("RU", "DAILY", 0)
    assert a.minimal_divergence == pytest.approx(0.1)
    assert got["signups"].alert_name == "cc9cb67faf653125a39b232ccf4c0cf195507cc9"
    assert got["signups"].minimal_divergence is None
    # Editing a training setting changes the model; editing the threshold does not.
    edited = conform_sheet(raw).withColumn("train_window_days", F.lit(4).cast("bigint")) \
        .withColumn("anomaly_threshold", F.lit(0.5))
    names2 = {r.alert: r.model_name for r in with_identity(resolve_config(edited)).collect()}
    assert names2["daily_sales"] != a.model_name
    thr = conform_sheet(raw).withColumn("anomaly_threshold", F.lit(0.5))
    names3 = {r.alert: r.model_name for r in with_identity(resolve_config(thr)).collect()}
    assert names3["daily_sales"] == a.model_name
    assert len(ALERT_SCHEMA.fields) == 19


def test_canonical_window_and_population(spark):
    rows = [(1, "2024-01-07", "n", "web", "10", 50), (2, "2024-01-08", "n", "web", "11", 10),
            (3, "2024-01-09", "n", "web", "oops", 50), (4, "2024-01-09", "s", None, "7.5", 50),
            (5, "2024-01-10", "s", "app", "9", 9), (6, "bad", "n", "web", "1", 50),
            (7, "2024-01-09", "s", "app", "4", None)]
    src = spark.createDataFrame(rows, "id int, day string, zone string, channel string, "
                                      "amount string, visits bigint")
    canon = series.canonicalize(src, "day", "amount", ["zone", "channel"], "visits")
    win = series.trailing_window(canon, 3)
    kept = series.population_filter(win, "visits", 10)
    got = {r.id: (r.group_cols, r.metric) for r in kept.collect()}
    assert got == {2: ("n.web", 11.0), 3: ("n.web", None), 4: ("s", 7.5)}
    assert sorted(r.id for r in win.collect()) == [2, 3, 4, 5, 7]
    train = series.training_set(kept, 1, "2024-01-10 00:00:00")
    assert [r.metric for r in train.collect()] == [11.0]


def test_fill_gaps(spark):
    rows = [("a", d("2024-01-01"), 2.0, "x"), ("a", d("2024-01-02"), 6.0, "y"),
            ("a", d("2024-01-04"), 1.0, "z"), ("a", d("2024-01-06"), 9.0, "f"),
            ("b", d("2024-01-01"), 5.0, "e"), ("c", d("2024-01-04"), 8.0, "p"),
            ("c", d("2024-01-05"), None, "q"), ("c", None, 50.0, "nulled")]
    df = spark.createDataFrame(rows, "sku string, day date, qty double, note string")
    out = gaps.fill_gaps(df, ["sku"], "qty", "day", 5, "2024-01-05")
    assert out.columns == ["note", "sku", "qty", "day"]
    got = sorted((r.sku, str(r.day), r.qty, r.note) for r in out.collect())
    assert got == [("a", "2024-01-02", 6.0, "y"), ("a", "2024-01-03", 0.0, None),
                   ("a", "2024-01-04", 1.0, "z"), ("a", "2024-01-05", 0.0, None),
                   ("c", "2024-01-04", 8.0, "p"), ("c", "2024-01-05", 0.0, "q")]
    hist = gaps.fill_gaps(df, ["sku"], "qty", "day", 5, "2024-01-05", keep_history=True)
    assert ("a", "2024-01-01", 2.0, "x") in [(r.sku, str(r.day), r.qty, r.note) for r in hist.collect()]


F4 = [(150, 80, 120, True, "Higher", 0.25, False), (40, 80, 120, True, "Lower", 0.5, False),
      (110, 80, 120, False, "Middle", 1.1, False), (120, 80, 120, False, "Middle", 1.2, False),
      (126, 80, 120, True, "Higher", 0.05, True), (5, 5, 5, False, "Middle", 0.0, True),
      (3, 0, 0, True, "Higher", None, None), (-2, -10, -5, True, "Higher", -1.4, True),
      (-12, -10, -5, True, "Lower", 2.2, False), (1, -4, 4, False, "Middle", None, None),
      (None, 80, 120, True, "Middle", None, None)]


def test_classification(spark):
    df = spark.createDataFrame([(None if m is None else float(m), float(lo), float(hi), a)
                                for m, lo, hi, a, *_ in F4],
                               "metric double, lower_bound double, upper_bound double, is_anomaly boolean")
    out = df.withColumn("direction", classify.direction(F.col("metric"), F.col("lower_bound"),
                                                        F.col("upper_bound")))
    out = out.withColumn("divergence", classify.divergence(
        F.col("metric"), F.col("lower_bound"), F.col("upper_bound"), F.col("direction")))
    out = out.withColumn("is_filtered", classify.is_filtered(F.col("divergence"), 0.1))
    feed = results.anomaly_feed(out)
    rows = out.collect()
    for row, (m, lo, hi, a, direction, div, filt) in zip(rows, F4):
        assert row.direction == direction
        if div is None:
            assert row.divergence is None
        else:
            assert row.divergence == pytest.approx(div)
        assert row.is_filtered == filt
    assert sorted(r.metric for r in feed.collect()) == [-12.0, 40.0, 150.0]


def test_band_arithmetic(spark):
    z = band_z(0.95)
    df = spark.createDataFrame([(119.0,), (120.0,), (100.0,)], "metric double")
    b = band_columns(F.col("metric"), F.lit(100.0), F.lit(10.0), z)
    rows = df.select(b["lower_bound"].alias("lo"), b["upper_bound"].alias("hi"),
                     b["is_anomaly"].alias("a"), b["anomaly_probability"].alias("p")).collect()
    assert rows[0].lo == pytest.approx(80.4004, abs=1e-4)
    assert rows[0].hi == pytest.approx(119.5996, abs=1e-4)
    assert rows[0].p == pytest.approx(0.942567, abs=1e-6) and rows[0].a is False
    assert rows[1].p == pytest.approx(0.954500, abs=1e-6) and rows[1].a is True
    zero = spark.range(1).select(anomaly_probability(F.lit(5.0), F.lit(5.0), F.lit(0.0)).alias("p"),
                                 anomaly_probability(F.lit(6.0), F.lit(5.0), F.lit(0.0)).alias("q"))
    r = zero.first()
    assert (r.p, r.q) == (0.0, 1.0)


def test_upsert_is_idempotent_and_never_deletes(spark):
    schema = "alert_name string, date_col string, group_cols string, metric double"
    target = spark.createDataFrame([("A", "01", "n", 10.0), ("A", "02", "n", 20.0),
                                    ("B", "02", "n", 99.0)], schema)
    updates = spark.createDataFrame([("A", "02", "n", 25.0), ("A", "03", "n", 30.0)], schema)
    once = results.upsert(target, updates)
    twice = results.upsert(once, updates)
    want = [("A", "01", "n", 10.0), ("A", "02", "n", 25.0), ("A", "03", "n", 30.0),
            ("B", "02", "n", 99.0)]
    assert sorted(map(tuple, once.collect())) == want
    assert sorted(map(tuple, twice.collect())) == want


def test_run_merge_rejects_ambiguous_batches(spark):
    schema = ("run_at timestamp_ntz, alert_name string, date_col timestamp_ntz, group_cols string, "
              "metric double, population double, is_anomaly boolean, lower_bound double, "
              "upper_bound double, anomaly_probability double")
    t1, t2, t3 = ts("2024-01-01 00:00"), ts("2024-01-01 06:00"), ts("2024-01-01 12:00")
    day = ts("2023-12-30 00:00")
    rows = [(t1, "a", day, "k", 1.0, None, False, 0.0, 2.0, 0.5),
            (t1, "a", day, "k", 1.0, None, False, 0.0, 2.0, 0.5),   # exact copy counts once
            (t2, "a", day, "k", 3.0, None, True, 0.0, 2.0, 0.9),
            (t2, "a", day, "k", 4.0, None, True, 0.0, 2.0, 0.9),    # conflict: batch t2 fails
            (t3, "a", day, "j", None, None, None, None, None, None)]  # unscored
    runs = spark.createDataFrame(rows, schema)
    merged = results.merge_runs(runs).collect()
    assert len(merged) == 1 and merged[0].metric == 1.0 and merged[0].last_run_at == t1
    assert [r.run_at for r in results.rejected_batches(runs).collect()] == [t2]


def test_staleness_rules(spark):
    def entry(model, day, severity="INFO", op="model_train"):
        return ("h", ts(f"2024-01-{day:02d} 00:00"), severity, op, f'{{"model_name": "{model}"}}')
    log = spark.createDataFrame(
        [entry("m1", 1), entry("m1", 9), entry("m2", 2), entry("m2", 9, "ERROR"),
         entry("m3", 3), entry("m4", 9, op="anomaly_update"), entry("m5", 1)],
        "name string, operation_time timestamp_ntz, severity string, operation string, op_data string")
    cat_rows, alert_rows = [], []
    for i, (m, interval) in enumerate([("m1", 7), ("m2", 7), ("m3", 7), ("m4", 7), ("m5", None),
                                       ("m6", None)]):
        settings = f'{{"table": "t{i}"}}'
        cat_rows.append((m, settings, ts("2023-12-01 00:00")))
        alert_rows.append((m, m, interval, f"t{i}"))
    catalog = spark.createDataFrame(cat_rows, "model_name string, settings string, created_at timestamp_ntz")
    alerts = spark.createDataFrame(alert_rows, "alert_name string, alert string, "
                                               "retrain_interval_days bigint, source_table string")
    from vigil.sources.config import settings_struct
    alerts = alerts.select("*", F.lit(None).cast("string").alias("date_column"),
                           F.lit(None).cast("string").alias("metric"),
                           F.lit(None).cast("array<string>").alias("grouping_columns"),
                           F.lit(None).cast("bigint").alias("train_window_days"),
                           F.lit(None).cast("string").alias("population_col"),
                           F.lit(None).cast("bigint").alias("min_population"),
                           F.lit(None).cast("string").alias("region"),
                           F.lit(None).cast("string").alias("granularity"),
                           F.lit(None).cast("bigint").alias("backfill_days"))
    alerts = alerts.withColumn("settings", settings_struct())
    stale = upkeep.stale_alerts(alerts, catalog, log, "2024-01-10 00:00:00")
    assert sorted(r.alert_name for r in stale.collect()) == ["m2", "m4", "m6"]


def test_sample_size(spark):
    # Values in shuffled order are given directly: rn is the position.
    vals = [10, 20, 12, 20, 11, 26, 15, 22]
    rows = spark.createDataFrame([(i + 1, i + 1, float(v)) for i, v in enumerate(vals)],
                                 "rn bigint, line_id bigint, amount double")
    samples = (rows.withColumn("sample", F.pmod("rn", F.lit(2)).cast("int"))
               .withColumn("in_row", F.ceil(F.col("rn") / 2).cast("bigint")))
    curve = sampling.convergence_curve(samples, "amount")
    got = {(r.sample, r.in_row): r.round_div for r in curve.collect()}
    assert [got[(1, i)] for i in (2, 3, 4)] == [10, 0, 9]
    assert [got[(0, i)] for i in (2, 3, 4)] == [0, 10, 0]
    assert [tuple(r) for r in sampling.sample_size(curve, 10).collect()] == [(10, 3.0)]
    assert [tuple(r) for r in sampling.sample_size(curve, 9).collect()] == [(9, 4.0)]
    assert [tuple(r) for r in sampling.sample_size(curve, 5).collect()] == [(0, 3.0)]


def test_row_numbering_with_a_hot_group_of_copies(spark):
    # A third of the rows are copies of one line; numbering must stay a permutation.
    rows = [(i, float(i)) for i in range(1, 201)] + [(7, 7.0)] * 100
    df = spark.createDataFrame(rows, "line_id bigint, amount double").repartition(7)
    out = sampling.split_samples(df, "amount", 3, 42, "line_id")
    got = out.collect()
    assert sorted(r.rn for r in got) == list(range(1, 301))
    sizes = {}
    for r in got:
        sizes[r.sample] = sizes.get(r.sample, 0) + 1
        assert r.in_row == math.ceil(r.rn / 3)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    order = [r.line_id for r in sorted(got, key=lambda r: r.rn)]
    want = sorted(order, key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    assert order == want


def test_numbering_within_parts_that_span_several_ranges(spark):
    # Shop 1 holds most rows and one line of it many copies; some keys are missing.
    rows = ([(1, i, 1.0) for i in range(300)] + [(1, 7, 1.0)] * 100 + [(s, s, 2.0) for s in range(2, 20)]
            + [(1, None, 3.0)] * 2 + [(None, 5, 4.0)])
    df = spark.createDataFrame(rows, "shop_id bigint, line_id bigint, amount double").repartition(5)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    usual = spark.conf.get(coalesce)
    try:
        spark.conf.set(coalesce, "false")
        out = sampling.number_rows(df, 42, "line_id", ["shop_id"])
        got = out.collect()
    finally:
        spark.conf.set(coalesce, usual)
    # Rows without a line have the first numbers, but are left out, as are rows without a shop.
    of_one = sorted((r for r in got if r.shop_id == 1), key=lambda r: r.rn)
    assert [r.rn for r in of_one] == list(range(3, 403))
    lines = [r.line_id for r in of_one]
    assert lines == sorted(lines, key=lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())
    assert sorted((r.shop_id, r.rn) for r in got if r.shop_id != 1) == [(s, 1) for s in range(2, 20)]
    assert sampling.number_rows(df.where("false"), 42, "line_id", ["shop_id"]).count() == 0


def test_numbered_rows_are_not_shuffled_again(spark):
    df = spark.range(100).selectExpr("id % 3 as shop_id", "id as line_id", "double(id) as amount")
    for part in ([], ["shop_id"]):
        out = sampling.split_samples(df, "amount", 3, 42, "line_id", part)
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "partitioning(" not in plan


def test_running_means_shuffle_the_rows_once(spark):
    df = spark.range(100).selectExpr("id as line_id", "double(id) as amount")
    curve = sampling.convergence_curve(sampling.split_samples(df, "amount", 3, 42, "line_id"), "amount")
    plan = curve._jdf.queryExecution().executedPlan().toString()
    # One shuffle holds the rows, the other two the totals of blocks.
    assert plan.count("partitioning(") == 3


def test_alert_sheet_from_csv_gets_declared_types(spark, tmp_path):
    # A hand-edited sheet: some columns missing, numbers typed as text.
    path = tmp_path / "sheet.csv"
    path.write_text("type,alert,table,ml_columns,grouping_columns,date_column,train_window_days,"
                    "anomaly_threshold,minimal_divergence\n"
                    "arima,daily_sales,sales,\"amount, visits\",zone;channel,day,3,0.95, 0.1 \n"
                    "arima,broken,sales,amount,zone,day,three,x,n/a\n")
    from vigil.sources.config import read_alert_sheet
    sheet = read_alert_sheet(spark, str(path), fmt="csv")
    assert [f.name for f in sheet.schema.fields] == [f.name for f in ALERT_SCHEMA.fields]
    rows = {r.alert: r for r in resolve_config(sheet).collect()}
    assert rows["daily_sales"].train_window_days == 3
    assert rows["daily_sales"].anomaly_threshold == pytest.approx(0.95)
    assert rows["daily_sales"].minimal_divergence == pytest.approx(0.1)
    assert rows["daily_sales"].entity_column is None
    assert rows["broken"].train_window_days is None and rows["broken"].anomaly_threshold is None
