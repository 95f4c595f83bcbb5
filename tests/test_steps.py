"""Time steps, frequencies and reports built on them, against plain versions.  All rows are made up."""

import calendar
import datetime as dt
import os
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.functions.stats import band_z
from vigil.jobs import models as model_jobs
from vigil.jobs import scoring as scoring_jobs
from vigil.jobs.store import Store
from vigil.operators import arima, backtest, shifts, steps
from vigil.plans import series_reports, step_reports
from vigil.session import fresh_folder
from vigil.sources.alerts import AlertSet
from vigil.sources.config import ALERT_SCHEMA, Alert
from vigil.sources.tables import Catalog

LENGTHS = {"PER_MINUTE": 60, "HOURLY": 3600, "DAILY": 86400, "WEEKLY": 7 * 86400}
MONTHS = {"MONTHLY": 1, "QUARTERLY": 3, "YEARLY": 12}


def start_of(start, number, granularity):
    if granularity in LENGTHS:
        return start + dt.timedelta(seconds=LENGTHS[granularity] * number)
    year, month = divmod(start.year * 12 + start.month - 1 + MONTHS[granularity] * number, 12)
    return start.replace(year=year, month=month + 1, day=min(start.day, calendar.monthrange(year, month + 1)[1]))


@pytest.mark.parametrize("granularity", [*LENGTHS, *MONTHS, "FORTNIGHTLY"])
def test_points_belong_to_the_step_under_way(spark, granularity):
    rng, rows, want = random.Random(granularity), [], {}
    for day in (15, 29, 30, 31):
        start = dt.datetime(2023, 12 if day < 30 else 1, day, 11, 30)
        times = [start, *(start + dt.timedelta(seconds=rng.randrange(500 * 86400)) for _ in range(60))]
        # Step ends, and the moments before.
        times += [start_of(start, k, granularity) - dt.timedelta(microseconds=k % 2) for k in range(1, 9)
                  if granularity != "FORTNIGHTLY"]
        for i, time in enumerate(times):
            value = None if i == 0 else float("nan") if i == 1 else rng.random()
            rows.append((f"s{day}", time, value, granularity))
            if granularity != "FORTNIGHTLY" and i > 1:
                number = 0
                while start_of(start, number + 1, granularity) <= time:
                    number += 1 if granularity in MONTHS else max(1, int(
                        (time - start_of(start, number, granularity)).total_seconds() // LENGTHS[granularity]))
                want.setdefault((f"s{day}", start_of(start, number, granularity)), []).append(value)
    df = spark.createDataFrame(rows, "group_cols string, date_col timestamp_ntz, metric double, granularity string")
    found = {(r.group_cols, r.date_col): (r.points, r.metric) for r in steps.step_means(df, "group_cols").collect()}
    assert found.keys() == want.keys()
    assert all(found[k] == (len(v), pytest.approx(statistics.mean(v))) for k, v in want.items())


def test_typical_gap(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [("a", "x", day + dt.timedelta(days=7 * i)) for i in range(4)] * 2          # weekly, repeated
    rows += [("a", "y", day), ("a", "y", day + dt.timedelta(days=1)), ("b", "x", day), ("b", "y", day)]
    rows += [("c", "x", day + dt.timedelta(hours=h)) for h in (0, 1, 3)]               # a tie
    found = {r.alert_name: (r.typical_gap_seconds, r.typical_share, r.detected) for r in steps.typical_gaps(
        spark.createDataFrame(rows, "alert_name string, group_cols string, date_col timestamp_ntz")).collect()}
    assert found == {"a": (7 * 86400, 0.75, "WEEKLY"), "c": (3600, 0.5, "HOURLY")}
    gaps = [0, 59, 3599, 3600, 86399, 86400, 7 * 86400, 28 * 86400, 90 * 86400, 365 * 86400, None]
    named = spark.createDataFrame([(g,) for g in gaps], "g long").select(steps.frequency_of(F.col("g"))).collect()
    assert [r[0] for r in named] == ["PER_MINUTE"] * 3 + ["HOURLY"] * 2 + ["DAILY", "WEEKLY", "MONTHLY", "QUARTERLY", "YEARLY", "DAILY"]


def step_rows(spark, series):
    rows = [(alert, key, dt.datetime(2024, 1, 1) + dt.timedelta(days=k), k, v)
            for (alert, key), values in series.items() for k, v in values.items()]
    return spark.createDataFrame(rows, "alert_name string, group_cols string, date_col timestamp_ntz, step long, metric double")


def test_backtest_equals_a_fit_for_every_step(spark):
    rng = np.random.default_rng(1)
    series = {("a", "noisy"): {k: 1e9 + rng.normal() for k in range(60) if k not in (20, 21, 40)},
              ("b", "noisy"): {k: float(rng.normal()) for k in range(40)},
              ("a", "line"): {k: 2.0 * k + (5 if k == 30 else 0) for k in range(32)},
              ("a", "flat"): {k: 3.0 for k in range(30)}}
    alerts = [Alert("a", "a", "arima", "t", "m", train_window_days=15, anomaly_threshold=0.9),
              Alert("b", "b", "arima", "t", "m", train_window_days=30)]
    found = {(r.alert_name, r.group_cols, (r.date_col - dt.datetime(2024, 1, 1)).days): r
             for r in backtest.replay(step_rows(spark, series), alerts).collect()}
    want = 0
    for (alert, key), values in series.items():
        days, z = (15, band_z(0.9)) if alert == "a" else (30, band_z(None))
        for k in values:
            pairs = np.array([(values[j - 1], values[j]) for j in range(max(1, k - days + 1), k) if j in values and j - 1 in values])
            if k - 1 not in values or len(pairs) < 8 or np.ptp(pairs[:, 0]) == 0:
                assert (alert, key, k) not in found
                continue
            x, y = pairs.T
            slope = np.sum((x - x.mean()) * (y - y.mean())) / np.sum((x - x.mean())**2)
            left = y - y.mean() - slope * (x - x.mean())
            expected = y.mean() + slope * (values[k - 1] - x.mean())
            row = found[alert, key, k]
            assert row.expected == pytest.approx(expected, abs=1e-5)
            if key == "line" and k <= 30:
                assert row.stderr == 0 and row.is_anomaly == (k == 30)
            else:
                stderr = np.sqrt(np.sum(left**2) / (len(pairs) - 2))
                assert row.stderr == pytest.approx(stderr, rel=1e-4)
                assert row.is_anomaly == (abs(values[k] - expected) > z * stderr)
            want += 1
    assert len(found) == want
    # Later steps change no earlier row.
    early = backtest.replay(step_rows(spark, series).where("step < 25"), alerts).collect()
    assert {(r.alert_name, r.group_cols, (r.date_col - dt.datetime(2024, 1, 1)).days): r for r in early} == {
        k: r for k, r in found.items() if k[2] < 25}


def test_strongest_shift(spark):
    rng = np.random.default_rng(4)
    series = {("a", "moved"): {k: 1e6 + rng.normal() + (9 if k >= 17 else 0) for k in range(40) if k % 5},
              ("a", "short"): dict.fromkeys(range(13), 1.0) | {3: 2.0}, ("a", "flat"): dict.fromkeys(range(30), 2.0)}
    (row,) = shifts.strongest_shift(step_rows(spark, series), ["alert_name", "group_cols"]).collect()
    values, days = np.array(list(series["a", "moved"].values())), list(series["a", "moved"])
    gains = {i: 1 - (np.sum((values[:i] - values[:i].mean())**2) + np.sum((values[i:] - values[i:].mean())**2))
             / np.sum((values - values.mean())**2) for i in range(7, len(values) - 6)}
    best = max(gains, key=gains.get)
    assert (row.shifted_at - dt.datetime(2024, 1, 1)).days == days[best] == 17 and row.points == len(values)
    assert row.explained == pytest.approx(gains[best], abs=1e-6)
    assert (row.level_before, row.level_after) == pytest.approx((values[:best].mean(), values[best:].mean()))


def folder_with_alert(spark, **settings):
    """A folder with one weekly table and one alert on it."""
    base = fresh_folder(spark, "tests")
    rows = [("zone", dt.datetime(2023, 1, 4) + dt.timedelta(days=7 * i), 100.0 + i % 4) for i in range(70)]
    spark.createDataFrame(rows, "zone string, at timestamp_ntz, sold double").write.parquet(f"{base}/sales.parquet")
    alert = {"type": "arima", "alert": "Weekly sales", "table": "sales", "ml_columns": "sold", "grouping_columns": "zone",
             "date_column": "at", "train_window_days": 600} | settings
    spark.createDataFrame([tuple(alert.get(f.name) for f in ALERT_SCHEMA.fields)], ALERT_SCHEMA).write.parquet(
        f"{base}/alert_defs.parquet")
    return base


def test_an_automatic_frequency_is_trained_and_scored(spark):
    base = folder_with_alert(spark, granularity=steps.AUTO)
    store = Store(spark, fresh_folder(spark, "store"))
    outcome = model_jobs.create_models(spark, base, store, as_of="2024-04-20").collect()
    assert [r.outcome for r in outcome] == ["INFO"]
    scored = scoring_jobs.update_anomalies(spark, base, store, "2024-05-10").first()
    assert (scored.outcome, scored.message) == ("INFO", None) and scored.points >= 60
    (row,) = step_reports.alert_frequency_check(spark, base).collect()
    assert (row.detected, row.matches) == ("WEEKLY", True)
    assert step_reports.scoring_steps_all_alerts(spark, base).count() == 70


def test_an_unknown_frequency_is_an_error(spark):
    base = folder_with_alert(spark, granularity="FORTNIGHTLY")
    store = Store(spark, fresh_folder(spark, "store"))
    assert model_jobs.create_models(spark, base, store, as_of="2024-04-20").first().outcome == "ERROR"
    assert step_reports.scoring_steps_all_alerts(spark, base).count() == 0


def test_missing_steps(spark):
    base = folder_with_alert(spark)                            # weekly rows, declared daily
    (row,) = step_reports.missing_data_report(spark, base, "2024-05-05").collect()
    assert (row.due_steps, row.missing_steps, row.longest_gap, row.silent_steps) == (487, 417, 6, 3)
    assert row.last_present == dt.datetime(2024, 5, 1)


def test_tables_and_views_belong_to_their_folder(spark):
    one, other = folder_with_alert(spark), fresh_folder(spark, "tests")
    catalog = Catalog(spark, one, ["sales"])
    assert catalog.source("(select count(*) n from Sales)").first().n == 70
    catalog.save_view("totals", catalog.source("sales").groupBy("zone").count())
    assert Catalog(spark, one, []).source("totals").first()["count"] == 70
    assert catalog.source("(with t as (select * from totals) select * from t)").count() == 1
    for text in ("sales", "totals", "(select * from sales)", "(select * from totals)"):
        with pytest.raises(LookupError):
            Catalog(spark, other, ["sales", "totals"]).source(text)


def test_every_source_is_scanned_once_for_all_its_alerts(spark, sf001):
    alerts = AlertSet(spark, sf001)
    rows = series_reports.all_alert_series(alerts)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    sources = Counter(a.source_table for a in alerts.runnable)
    # One scan for the rows and one for the latest times.
    assert plan.count("Relation [") == 2 * len(sources) < len(alerts.runnable)
