"""Rescoring after refits and reloads, and anomalies traced through the levels of the business.  All rows are made up."""

import datetime as dt
import os

from vigil.operators import rescoring, results, rollup
from vigil.plans import job_runs
from vigil.plans.oracles import load_sql
from vigil.sources.config import Alert

from tests.compare import assert_same, duck


def day(n, hour=0):
    return dt.datetime(2024, 3, 1, hour) + dt.timedelta(days=n)


def test_stored_results_follow_the_newest_bands(spark, data_root, monkeypatch):
    stores, start = [], job_runs.seeded_store
    monkeypatch.setattr(job_runs, "seeded_store", lambda *a: stores.append(start(*a)) or stores[-1])
    base = os.path.join(data_root, "sf0.01")
    rescored = job_runs.rescore_after_refit(spark, base)
    assert_same(rescored, duck(base, load_sql("rescore_after_refit")))
    stored, merged = stores[0].results(), results.merge_runs(spark.read.parquet(f"{base}/detector_runs.parquet"))
    assert stored.count() == merged.count() > rescored.count() > 0
    values = [*results.RESULT_KEY, "metric", "lower_bound", "is_anomaly"]
    assert rescored.select(values).exceptAll(stored.select(values)).count() == 0
    kept = merged.join(rescored, results.RESULT_KEY, "left_anti").select(values)
    assert kept.exceptAll(stored.select(values)).count() == 0
    titles = {(r.alert, r.explanation is None) for r in stored.select("alert", "explanation").collect()}
    assert titles == {("Revenue per shop", False), ("Shop visits", False)}


def test_a_band_without_width_and_odd_thresholds(spark):
    scored = spark.createDataFrame(
        [("a", day(0), "x", 5.0, 1.0, True, 0.0, 1.0, 1.0, day(9)), ("a", day(1), "x", 6.0, 1.0, False, 0.0, 9.0, 0.1, day(9)),
         ("a", day(2), "x", float("nan"), 1.0, False, 0.0, 9.0, 0.1, day(9)), ("b", day(0), "x", 5.0, 1.0, True, 0.0, 1.0, 1.0, day(9))],
        "alert_name string, date_col timestamp_ntz, group_cols string, metric double, population double, is_anomaly boolean, "
        "lower_bound double, upper_bound double, anomaly_probability double, last_run_at timestamp_ntz")
    bands = spark.createDataFrame(
        [("a", day(5), "x", day(0), 5.0, 0.0), ("a", day(5), "x", day(1), 5.0, 0.0), ("a", day(5), "x", day(1), 4.0, 9.0),
         ("a", day(5), "x", day(1), 7.0, -1.0), ("a", day(5), "x", day(2), 5.0, 1.0), ("a", day(4), "x", day(0), 99.0, 1.0)],
        "alert_name string, trained_at timestamp_ntz, group_cols string, date_col timestamp_ntz, expected double, stderr double")
    for threshold in (None, float("nan"), 1.0, 0.9):
        alert = Alert(alert_name="a", alert="A", type="arima", source_table="t", metric="m", anomaly_threshold=threshold)
        found = {r.date_col: (r.is_anomaly, r.change) for r in rescoring.rescore(scored, bands, [alert]).collect()}
        assert found == {day(0): (False, "cleared"), day(1): (True, "raised")}


def test_backlog_names_the_first_reason(spark):
    rows = [("a", "x", day(i), metric, tracked, loaded) for i, metric, tracked, loaded in [
        (0, 1.0, True, day(3)), (1, 1.0, True, day(20)), (1, 1.0, True, day(2)), (2, 1.0, True, day(3)),
        (3, float("nan"), True, day(3)), (4, None, True, day(3)), (5, 1.0, True, day(10))]]
    rows += [("b", "x", day(0), 1.0, False, None), ("c", "x", day(0), 1.0, True, day(1)), ("c", "x", day(1), 1.0, True, day(1))]
    points = spark.createDataFrame(rows, "alert_name string, group_cols string, date_col timestamp_ntz, metric double, "
                                         "tracked boolean, loaded_at timestamp_ntz")
    runs = [("a", "x", day(i), day(10)) for i in (1, 2, 5)] + [("b", "x", day(0), day(10)), ("c", "x", day(0), day(10))]
    scored = spark.createDataFrame(runs, "alert_name string, group_cols string, date_col timestamp_ntz, last_run_at timestamp_ntz")
    trained = spark.createDataFrame([("a", day(10)), ("c", day(11))], "alert_name string, last_trained timestamp_ntz")
    want = {("a", day(0), "new", day(3), None), ("a", day(1), "reloaded", day(20), day(10)), ("b", day(0), "untracked", None, day(10)),
            ("c", day(0), "refit", day(1), day(10)), ("c", day(1), "new", day(1), None)}
    for given in (points, points.union(points)):
        found = rescoring.backlog(given, scored, trained).drop("group_cols").collect()
        assert len(found) == len(want) and set(map(tuple, found)) == want


def test_levels_add_up_and_one_cause_has_one_root(spark):
    def amount(d, zone, shop):
        usual = 100.0 + 7 * (d * (shop + 3) % 5)
        return usual * 9 if d == 30 or (d == 20 and zone is None) or (d == 12 and shop == 2) else usual

    lines, places = [], [("n", "web", 1), ("n", "web", 2), ("n", None, 3), (None, "web", 4), (None, None, None)]
    for d in range(40):
        for zone, channel, shop in places:
            lines.append((len(lines), day(d, 5), zone, channel, shop, amount(d, zone, shop or 0)))
    lines += lines[:50] + [(10_000, day(3), "n", "web", 1, None), (10_001, day(50), "lone", "web", 9, 5.0)]
    frame = spark.createDataFrame(lines, "line_id long, ts timestamp_ntz, zone string, channel string, shop_id long, amount double")
    revenue = rollup.daily_revenue(frame)
    totals = {}
    for r in revenue.groupBy("day", "series.level").agg({"y": "sum"}).collect():
        totals.setdefault(r["day"], set()).add(round(r["sum(y)"], 2))
    assert len(totals) == 41 and all(len(values) == 1 for values in totals.values())
    roots = {}
    for r in rollup.with_root_level(rollup.anomalies(revenue)).where("direction = 'Higher'").collect():
        roots.setdefault(r.day.isoformat(), []).append((r.level, r.zone, r.shop_id, r.root_level))
    everywhere = roots[day(30).date().isoformat()]
    assert {root for *_, root in everywhere} == {"company"} and len(everywhere) == 1 + 2 + 4 + 5
    assert ("shop", "n", 2, "shop") in roots[day(12).date().isoformat()] or ("shop", "n", 2, "channel") in roots[day(12).date().isoformat()]
    assert rollup.anomalies(rollup.daily_revenue(frame.limit(0))).count() == 0
