"""Model checks on made-up series with and without holidays."""

import datetime as dt

import numpy as np
import pytest

from vigil.operators import model_checks
from vigil.sources.config import Alert

START = dt.datetime(2023, 1, 1)


def points(spark, series, granularity="DAILY"):
    rows = [("a", key, granularity, START, k, START + dt.timedelta(days=k), float(v))
            for key, values in series.items() for k, v in values.items()]
    return spark.createDataFrame(rows, "alert_name string, group_cols string, granularity string, start timestamp_ntz, "
                                       "step long, date_col timestamp_ntz, metric double")


def test_a_known_holiday_brings_its_days_into_the_band(spark):
    rng, holidays = np.random.default_rng(2), [40, 130, 220]
    series = {key: {k: 100 + rng.normal() + (30 if k in holidays and key == "lifted" else 0) for k in range(250) if k % 17}
              for key in ("lifted", "plain")} | {"early": dict.fromkeys(range(20), 1.0) | {4: 2.0}, "two": {0: 1.0, 1: 2.0}}
    calendar = [("ru ", (START + dt.timedelta(days=k)).date(), "Fair") for k in holidays] * 2
    calendar += [("RU", dt.date(2023, 1, 3), None), ("US", dt.date(2023, 1, 4), "Other")]
    calendar = spark.createDataFrame(calendar, "region string, day date, holiday string")
    found = {r.group_cols: r for r in model_checks.holiday_coverage(
        points(spark, series), calendar, [Alert("a", "a", "arima", "t", "m", anomaly_threshold=0.9999)]).collect()}
    assert found["lifted"].coverage_with > found["lifted"].coverage_without and found["lifted"].holiday_points == 3
    assert found["early"].holiday_points == 0 and found["early"].coverage_with == found["early"].coverage_without
    assert found["two"].coverage_with is None and found["two"].points == 2


def test_weekly_steps_overlap_holidays_in_their_week(spark):
    calendar = spark.createDataFrame([("RU", dt.date(2023, 1, 7), "Fair"), ("RU", dt.date(2023, 1, 15), "Fair")],
                                     "region string, day date, holiday string")
    weeks = points(spark, {"s": {0: 1.0}}, "WEEKLY").unionByName(
        points(spark, {"s": {7: 1.0}}, "WEEKLY").selectExpr("alert_name", "group_cols", "granularity", "start", "1L step", "date_col", "metric"))
    marked = model_checks.on_holidays(weeks, calendar, [Alert("a", "a", "arima", "t", "m")])
    assert {r.step: r.on_holiday for r in marked.collect()} == {0: True, 1: False}


def test_skill_against_the_last_value(spark):
    cycle = [10, 20, 30, 40, 50, 60, 5]
    rng = np.random.default_rng(3)
    series = {"weekly": {k: cycle[k % 7] + rng.normal() / 10 for k in range(70)}, "short": dict.fromkeys(range(20), 1.0),
              "flat": dict.fromkeys(range(21), 1.0)}
    calendar = spark.createDataFrame([], "region string, day date, holiday string")
    alerts = [Alert("a", "a", "arima", "t", "m")]
    found = {r.group_cols: r for r in model_checks.forecast_skill(points(spark, series), calendar, alerts).collect()}
    assert found.keys() == {"weekly", "flat"} and found["weekly"].skill > 0.9 and found["weekly"].train_points == 63
    assert found["flat"].skill is None and found["flat"].model_error == 0
    # What is tested doesn't influence the forecast.
    moved = series["weekly"] | {k: series["weekly"][k] + 1000 for k in range(63, 70)}
    (other,) = model_checks.forecast_skill(points(spark, {"weekly": moved}), calendar, alerts).collect()
    assert other.model_error == pytest.approx(1000, abs=1)
