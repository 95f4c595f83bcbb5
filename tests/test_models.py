"""Statistical checks of the automatic model on series built here."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.functions.stats import band_z
from vigil.operators import arima, scoring

Z95 = band_z(0.95)


def ar1(n, phi, seed=7):
    rng = np.random.default_rng(seed)
    x = np.zeros(n)
    for t in range(1, n):
        x[t] = phi * x[t - 1] + rng.normal()
    return x


def test_ar1_recovered_and_flag_rate():
    x = ar1(1000, 0.6) + 50
    m = arima.fit_series(x, "NONE")
    assert (m["p"], m["d"]) == (1, 0) or m["p"] >= 1
    if m["q"] == 0 and m["p"] == 1:
        assert m["phi"][0] == pytest.approx(0.6, abs=0.1)
    pred, se = arima.one_step(x, m)
    ok = ~np.isnan(pred)
    share = np.mean(np.abs(x[ok] - pred[ok]) > Z95 * se[ok])
    assert 0.03 <= share <= 0.07


def test_spike_and_dip_flagged_in_sample_and_withheld():
    rng = np.random.default_rng(3)
    t = np.arange(120)
    y = 100 + 0.5 * t + 10 * np.sin(2 * np.pi * t / 7) + rng.normal(size=120)
    y[60] += 60
    y[90] -= 60
    m = arima.fit_series(y, "DAILY")
    pred, se = arima.one_step(y, m)
    assert y[60] > pred[60] + Z95 * se[60]
    assert y[90] < pred[90] - Z95 * se[90]
    train = y[:110]
    m2 = arima.fit_series(train, "DAILY")
    fc, fse = arima.forecast(train, m2, 10)
    new = y[110:].copy()
    new[3] += 80
    new[6] -= 80
    assert new[3] > fc[3] + Z95 * fse[3]
    assert new[6] < fc[6] - Z95 * fse[6]


def test_random_walk_is_differenced_and_bands_widen():
    rw = np.cumsum(np.random.default_rng(11).normal(size=300))
    m = arima.fit_series(rw, "NONE")
    assert m["d"] >= 1
    _, fse = arima.forecast(rw, m, 10)
    assert np.all(np.diff(fse) > 0)


def test_constant_and_short_series():
    c = np.full(40, 5.0)
    m = arima.fit_series(c, "DAILY")
    pred, se = arima.one_step(c, m)
    assert m["status"] == "constant" and np.all(se == 0) and np.all(pred == 5.0)
    assert arima.fit_series(np.array([1.0, 2.0]), "DAILY")["status"] == "too_short"
    few = np.array([9.0, 10.0, 11.0, 10.0])
    m = arima.fit_series(few, "WEEKLY")
    (pred, se), (ahead, _) = arima.one_step(few, m), arima.forecast(few, m, 2)
    assert np.allclose(pred, 10) and np.allclose(ahead, 10) and np.allclose(se, (2 / 3 * 1.25) ** 0.5)


def test_grouped_fit_keeps_other_series(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [("good", start + dt.timedelta(days=i), float(v), False)
            for i, v in enumerate(ar1(120, 0.5) + 20)]
    rows += [("short", start, 1.0, False), ("short", start + dt.timedelta(days=1), 2.0, False)]
    g = spark.createDataFrame(rows, "group_cols string, date_col timestamp_ntz, metric double, "
                                    "interpolated boolean").withColumns(
        {"start": F.lit(start).cast("timestamp_ntz"), "step": F.datediff("date_col", F.lit(start))})
    models, bands = arima.split_fit(arima.fit_and_band(g, "DAILY", 5))
    status = {r.group_cols: r.status for r in models.collect()}
    assert status == {"good": "ok", "short": "too_short"}
    assert bands.where("group_cols = 'short'").count() == 0
    scored = scoring.detect_in_sample(bands, 0.95).where("group_cols = 'good'")
    assert scored.count() > 100


def test_many_series_share_a_batch_and_one_may_go_on_in_the_next(spark):
    start = dt.datetime(2024, 1, 1)
    values = {f"s{k}": ar1(20 + 3 * k, 0.5, seed=k) + 20 for k in range(5)} | {"few": np.array([1.0, 2.0])}
    rows = [(key, start + dt.timedelta(days=i), float(v), False, start, i) for key, of in values.items() for i, v in enumerate(of)]
    g = spark.createDataFrame(rows, "group_cols string, date_col timestamp_ntz, metric double, interpolated boolean, "
                                    "start timestamp_ntz, step long")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(size)
    fitted = arima.fit_and_band(g, "DAILY", 3, num_partitions=1)
    assert "MapInArrow" in fitted._jdf.queryExecution().optimizedPlan().toString()
    try:
        spark.conf.set(size, "7")
        models, bands = (part.collect() for part in arima.split_fit(fitted))
    finally:
        spark.conf.set(size, usual)
    assert {m.group_cols: m.n_points for m in models} == {key: len(of) for key, of in values.items()}
    for key, of in values.items():
        own = sorted((b.date_col, b.expected) for b in bands if b.group_cols == key and not b.in_sample)
        if key == "few":
            assert not own
        else:
            ahead, _ = arima.forecast(of, arima.fit_series(of, "DAILY"), 3)
            assert own == [(start + dt.timedelta(days=len(of) + i), pytest.approx(v)) for i, v in enumerate(ahead)]


def weekly_series(n=120, scale=1.0, peak=0.0, seed=0):
    rng = np.random.default_rng(seed)
    return scale * (100 + 20 * np.sin(2 * np.pi * np.arange(n) / 7) + peak * (np.arange(n) % 7 == 0)
                    + rng.normal(0, 3, n))


def test_outlier_moves_no_later_prediction():
    clean = weekly_series()
    spiked = clean.copy()
    spiked[60] += 150
    model = arima.fit_series(clean, "DAILY")
    before, after = arima.one_step(clean, model)[0], arima.one_step(spiked, model)[0]
    assert np.nanmax(np.abs(before[61:] - after[61:])) < 15
    late = clean.copy()
    late[-3] += 150
    assert np.max(np.abs(arima.forecast(clean, model, 21)[0] - arima.forecast(late, model, 21)[0])) < 15


def outside(values, expected, stderr):
    """Share of the predicted values outside their 95% band."""
    ok = ~np.isnan(expected)
    return np.mean(np.abs(values[ok] - expected[ok]) > Z95 * stderr[ok])


def test_regular_weekly_peak_is_expected():
    for seed in range(5):
        series = weekly_series(161, peak=150, seed=seed)
        past, ahead = series[:140], series[140:]
        model = arima.fit_series(past, "DAILY")
        assert outside(past, *arima.one_step(past, model)) <= 0.1
        assert outside(ahead, *arima.forecast(past, model, 21)) <= 0.1


def test_first_week_and_new_closing_day_do_not_upset_later_weeks():
    spiked, closed = weekly_series(140), weekly_series(140)
    spiked[3] += 300
    closed[73::7] = 0
    for series in (spiked, closed):
        expected, stderr = arima.one_step(series, arima.fit_series(series, "DAILY"))
        assert outside(series[105:], expected[105:], stderr[105:]) <= 0.1


def test_order_does_not_depend_on_the_unit():
    for seed in range(10):
        noise = np.random.default_rng(seed).normal(50, 5, 150)
        one, other = arima.fit_series(noise, "DAILY"), arima.fit_series(noise * 1000, "DAILY")
        assert (one["p"], one["d"], one["q"], one["s"]) == (other["p"], other["d"], other["q"], other["s"])


def test_one_run_through_a_series_serves_bands_and_forecast():
    days = np.arange(200)
    series = 50 + 10 * (days % 7 == 0) + np.random.default_rng(4).normal(0, 2, len(days))
    model = arima.fit_series(series, "DAILY")
    run = arima._run_through(series, model)
    for _ in range(2):
        assert np.array_equal(arima.one_step(series, model, run), arima.one_step(series, model), equal_nan=True)
        assert np.array_equal(arima.forecast(series, model, 30, run), arima.forecast(series, model, 30))
