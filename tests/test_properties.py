"""Properties over generated small inputs."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vigil.functions.stats import band_columns, band_z
from vigil.operators import gaps, results

SETTINGS = settings(max_examples=6, deadline=None)
KEYS = st.tuples(st.sampled_from("AB"), st.integers(0, 4), st.sampled_from("xy"))


@SETTINGS
@given(st.dictionaries(KEYS, st.floats(-100, 100), max_size=8),
       st.dictionaries(KEYS, st.floats(-100, 100), max_size=8))
def test_upsert_idempotent_and_never_deletes(spark, target, updates):
    schema = "alert_name string, date_col int, group_cols string, metric double"
    t = spark.createDataFrame([(*k, v) for k, v in target.items()], schema)
    u = spark.createDataFrame([(*k, v) for k, v in updates.items()], schema)
    once = results.upsert(t, u)
    got = {tuple(r[:3]): r[3] for r in once.collect()}
    want = {**target, **updates}
    assert got == want
    assert sorted(map(tuple, results.upsert(once, u).collect())) == sorted(map(tuple, once.collect()))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 20),
                          st.one_of(st.none(), st.floats(0, 10))), max_size=25))
def test_filled_series_have_no_missing_day(spark, rows):
    start = dt.date(2024, 1, 1)
    df = spark.createDataFrame([(k, start + dt.timedelta(days=d), q) for k, d, q in rows],
                               "sku string, day date, qty double")
    as_of = start + dt.timedelta(days=25)
    out = gaps.fill_gaps(df, ["sku"], "qty", "day", 5, as_of)
    by_sku = {}
    for r in out.collect():
        by_sku.setdefault(r.sku, set()).add(r.day)
        assert r.qty is not None
    for sku, days in by_sku.items():
        first = min(days)
        want = {first + dt.timedelta(days=i) for i in range((as_of - first).days + 1)}
        assert days == want
    qualifying = {k for k, _, q in rows if q is not None and q > 5}
    assert set(by_sku) == qualifying


@SETTINGS
@given(st.lists(st.floats(-50, 50), min_size=1, max_size=20),
       st.floats(0.5, 0.98), st.floats(0.001, 0.019))
def test_higher_threshold_never_adds_anomalies(spark, metrics, low, step):
    df = spark.createDataFrame([(float(m),) for m in metrics], "metric double")
    def flagged(t):
        b = band_columns(F.col("metric"), F.lit(0.0), F.lit(10.0), band_z(t))
        return {i for i, r in enumerate(df.select(b["is_anomaly"].alias("a")).collect()) if r.a}
    assert flagged(min(low + step, 0.999)) <= flagged(low)


def test_merge_does_not_depend_on_partitioning(spark, sf001):
    runs = spark.read.parquet(f"{sf001}/detector_runs.parquet")
    a = sorted(map(tuple, results.merge_runs(runs.repartition(1)).collect()), key=repr)
    b = sorted(map(tuple, results.merge_runs(runs.repartition(7, "metric")).collect()), key=repr)
    assert a == b
