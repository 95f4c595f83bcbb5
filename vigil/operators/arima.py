"""Automatic seasonal ARIMA per series, fitted in parallel.

Spark sorts the training rows by series key and hands them to a function in
Arrow batches (``mapInArrow``); a series is small (one value per grid step of the
training window) while the number of series is what grows with the data, so many
series share a batch, coming and going.  The fit per series uses numpy only:

1. seasonal differencing at the cycle length when three full cycles exist;
2. the number of ordinary differences d <= 2 chosen by the KPSS level test
   (Kwiatkowski et al., 1992) at the 5% point;
3. ARMA(p, q) terms, p, q <= 2, estimated by two-stage least squares
   (Hannan and Rissanen, 1982): a long autoregression gives residuals, which
   enter the second regression as lagged innovations;
4. the order with the smallest AICc is kept (Hyndman and Khandakar, 2008),
   rejecting non-stationary or non-invertible candidates;
5. in-sample one-step predictions give the band of every training point and
   psi-weights (Box and Jenkins, 1970) widen the forecast band over the
   horizon.

Spikes are clipped (by the median absolute deviation) for fitting only, so
one anomaly does not inflate the variance or echo into the next prediction.
They are looked for after seasonal differencing, so a regular weekly peak or
closing day is no spike.  Points are always scored on their raw values.  A series that is too short,
constant or fails gets a status and as many bands as can be given; it never
fails the job.
"""

from __future__ import annotations

import cmath
import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators.steps import MICROS, MONTHS

# Seasonal cycle length (in grid steps) used for each granularity.
SEASON_STEPS = {"HOURLY": 24, "DAILY": 7, "WEEKLY": 52, "MONTHLY": 12, "QUARTERLY": 4}
# KPSS level-stationarity 5% critical value.
KPSS_CRITICAL_5 = 0.463
MAX_P = 2
MAX_Q = 2
# Below MIN_POINTS a series gets its mean as model, below LEAST_POINTS none.
MIN_POINTS = 8
LEAST_POINTS = 3
CLIP_MADS = 5.0
# Outliers in a row, or at one place of the cycle, after which the series counts as moved.
NEW_LEVEL = 3
# Bands are handed to Spark in batches of about so many rows.
BATCH_ROWS = 10_000

BAND_SCHEMA = T.StructType([
    T.StructField("group_cols", T.StringType()),
    T.StructField("date_col", T.TimestampNTZType()),
    T.StructField("metric", T.DoubleType()),
    T.StructField("expected", T.DoubleType()),
    T.StructField("stderr", T.DoubleType()),
    T.StructField("in_sample", T.BooleanType()),
    T.StructField("horizon", T.LongType()),
])

MODEL_SCHEMA = T.StructType([
    T.StructField("group_cols", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_points", T.LongType()),
    T.StructField("p", T.IntegerType()),
    T.StructField("d", T.IntegerType()),
    T.StructField("q", T.IntegerType()),
    T.StructField("seasonal_period", T.IntegerType()),
    T.StructField("ar", T.ArrayType(T.DoubleType())),
    T.StructField("ma", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("sigma2", T.DoubleType()),
    T.StructField("aicc", T.DoubleType()),
    T.StructField("start", T.TimestampNTZType()),
    T.StructField("granularity", T.StringType()),
])

_ARROW_TYPES = {"string": pa.string(), "timestamp_ntz": pa.timestamp("us"), "double": pa.float64(), "boolean": pa.bool_(),
                "bigint": pa.int64(), "int": pa.int32(), "array<double>": pa.list_(pa.float64())}
BAND_ARROW, MODEL_ARROW = (pa.schema([(f.name, _ARROW_TYPES[f.dataType.simpleString()]) for f in schema.fields])
                           for schema in (BAND_SCHEMA, MODEL_SCHEMA))


# ---------------------------------------------------------------- statistics

def kpss_stat(x: np.ndarray) -> float:
    """KPSS level-stationarity statistic with a Bartlett long-run variance."""
    n = len(x)
    e = x - x.mean()
    s = np.cumsum(e)
    lags = int(math.floor(4 * (n / 100.0) ** 0.25))
    lrv = float(np.dot(e, e)) / n
    for k in range(1, min(lags, n - 1) + 1):
        w = 1.0 - k / (lags + 1.0)
        lrv += 2.0 * w * float(np.dot(e[k:], e[:-k])) / n
    if lrv <= 0:
        return 0.0
    return float(np.dot(s, s)) / (n * n * lrv)


def choose_d(x: np.ndarray, max_d: int = 2) -> int:
    d = 0
    y = x
    while d < max_d and len(y) > 10 and np.std(y) > 0 and kpss_stat(y) > KPSS_CRITICAL_5:
        y = np.diff(y)
        d += 1
    return d


def clip_spikes(x: np.ndarray) -> np.ndarray:
    """Limit points further than CLIP_MADS robust deviations from the median."""
    med = np.median(x)
    mad = np.median(np.abs(x - med)) * 1.4826
    if mad <= 0:
        return x
    return np.clip(x, med - CLIP_MADS * mad, med + CLIP_MADS * mad)


def _lagmat(x: np.ndarray, lags: int, start: int) -> np.ndarray:
    return np.column_stack([x[start - k:len(x) - k] for k in range(1, lags + 1)]) if lags else \
        np.empty((len(x) - start, 0))


def _roots_ok(coefs: np.ndarray) -> bool:
    """True when 1 - c1 z - ... - ck z^k has all roots outside the unit circle."""
    if len(coefs) > 2:
        return bool(np.all(np.abs(np.roots(np.r_[-coefs[::-1], 1.0])) > 1.0 + 1e-6))
    # The inverse roots are those of z^2 - c1 z - c2.
    c1, c2 = (*coefs.tolist(), 0.0, 0.0)[:2]
    spread = cmath.sqrt(c1 * c1 + 4 * c2)
    return max(abs(c1 + spread), abs(c1 - spread)) * (1.0 + 1e-6) < 2.0


def long_residuals(w: np.ndarray, m: int) -> np.ndarray | None:
    """Residuals of an autoregression of order ``m``, or None for too few points."""
    n = len(w)
    if n - m < m + 5:
        return None
    X = np.column_stack([np.ones(n - m), _lagmat(w, m, m)])
    beta, *_ = np.linalg.lstsq(X, w[m:], rcond=None)
    e = np.zeros(n)
    e[m:] = w[m:] - X @ beta
    return e


def fit_arma(w: np.ndarray, p: int, q: int, long_order: int, e: np.ndarray | None):
    """Hannan-Rissanen ARMA(p, q) with intercept; returns (c, phi, theta, sigma2, resid).

    ``e`` are the ``long_residuals`` of ``long_order``.
    """
    n = len(w)
    if q > 0 and e is None:
        return None
    start = long_order + max(p, q) if q > 0 else p
    if n - start < p + q + 3:
        return None
    cols = [np.ones(n - start)]
    if p:
        cols.append(_lagmat(w, p, start))
    if q:
        cols.append(_lagmat(e, q, start))
    X = np.column_stack(cols)
    beta, *_ = np.linalg.lstsq(X, w[start:], rcond=None)
    c = float(beta[0])
    phi = np.asarray(beta[1:1 + p], dtype=float)
    theta = np.asarray(beta[1 + p:1 + p + q], dtype=float)
    if not _roots_ok(phi) or not _roots_ok(-theta):
        return None
    resid = arma_residuals(w, c, phi, theta)
    used = resid[max(p, q):]
    sigma2 = float(np.dot(used, used) / max(len(used) - (p + q + 1), 1))
    return c, phi, theta, sigma2, resid


def arma_residuals(w: np.ndarray, c: float, phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    p, first = len(phi), max(len(phi), len(theta))
    base = np.full(len(w) - first, float(c))
    for i in range(1, p + 1):
        base += phi[i - 1] * w[first - i:len(w) - i]
    before = w[:first] - (c / max(1e-12, 1 - phi.sum()) if p else c)
    if not len(theta):
        return np.r_[before, w[first:] - base]
    e = before.tolist()
    # Each residual needs those before it; plain numbers are fastest here.
    weights = [(-j, weight) for j, weight in enumerate(theta.tolist(), 1)]
    for value, expected in zip(w[first:].tolist(), base.tolist()):
        for back, weight in weights:
            expected += weight * e[back]
        e.append(value - expected)
    return np.array(e)


def psi_weights(phi: np.ndarray, theta: np.ndarray, d: int, s: int, h: int) -> np.ndarray:
    """MA(infinity) weights of the full model including differencing."""
    ar = np.r_[1.0, -phi]
    poly = np.convolve(ar, _difference_poly(d, s))
    terms, psi = _terms(poly[1:]), [1.0, *theta.tolist()][:h]
    psi += [0.0] * (h - len(psi))
    for j in range(h):
        for k, weight in terms:
            if k <= j:
                psi[j] -= weight * psi[j - k]
    return np.array(psi)


def _terms(weights: np.ndarray) -> list[tuple[int, float]]:
    """The lags, from one on, that have a weight; most lags of a seasonal difference have none."""
    return [(k, weight) for k, weight in enumerate(weights.tolist(), 1) if weight]


def _weighted(terms: list[tuple[int, float]], values: list[float], t: int = 0) -> float:
    """The weighted values before place ``t``, or the last ones.

    Added one by one, as ``sum`` rounds otherwise: where a model fits exactly, the last bit decides on an anomaly.
    """
    total = 0.0
    for k, weight in terms:
        total += weight * values[t - k]
    return total


# ------------------------------------------------------------------ the model

def _difference(x: np.ndarray, d: int, s: int) -> np.ndarray:
    w = x
    if s:
        w = w[s:] - w[:-s]
    for _ in range(d):
        w = np.diff(w)
    return w


def _mean_model(values: np.ndarray) -> dict:
    """The mean with the spread of a new observation around it, for series too short for lags."""
    n = len(values)
    return {"status": "ok", "n": n, "p": 0, "d": 0, "q": 0, "s": 0, "c": float(values.mean()),
            "phi": np.array([]), "theta": np.array([]),
            "sigma2": float(values.var(ddof=1) * (1 + 1 / n)), "aicc": None}


def fit_series(values: np.ndarray, granularity: str):
    """Choose and fit the model of one series on its regular grid."""
    n = len(values)
    if n < LEAST_POINTS:
        return {"status": "too_short", "n": n}
    if np.ptp(values) == 0:
        return {"status": "constant", "n": n, "level": float(values[0])}
    if n < MIN_POINTS:
        return _mean_model(values)
    s = SEASON_STEPS.get((granularity or "DAILY").upper(), 0)
    if not s or n < 3 * s + MIN_POINTS:
        s = 0
    if s:
        if np.var(clip_spikes(_difference(values, 0, s))) >= np.var(clip_spikes(np.diff(values))):
            s = 0
    xs = clip_spikes(_difference(values, 0, s))
    d = choose_d(xs)
    w = _difference(xs, d, 0)
    best = None
    long_order = max(3, min(int(round(math.log(max(len(w), 2)) * 2)), len(w) // 4))
    e = long_residuals(w, long_order)
    for p in range(MAX_P + 1):
        for q in range(MAX_Q + 1):
            res = fit_arma(w, p, q, long_order, e)
            if res is None:
                continue
            c, phi, theta, sigma2, resid = res
            # All candidates are judged on the same points, whatever their order.
            judged = resid[max(MAX_P, MAX_Q):]
            m, k = len(judged), p + q + 2
            spread = float(np.mean(judged ** 2)) if m else 0.0
            if spread <= 0 or m - k - 1 <= 0:
                aicc = -np.inf if spread <= 0 else np.inf
            else:
                aicc = m * math.log(spread) + 2 * k + 2 * k * (k + 1) / (m - k - 1)
            if best is None or aicc < best[0]:
                best = (aicc, p, q, c, phi, theta, sigma2)
    if best is None:
        return {"status": "no_fit", "n": n}
    aicc, p, q, c, phi, theta, sigma2 = best
    return {"status": "ok", "n": n, "p": p, "d": d, "q": q, "s": s, "c": c,
            "phi": phi, "theta": theta, "sigma2": max(sigma2, 0.0), "aicc": float(aicc)}


def _difference_poly(d: int, s: int) -> np.ndarray:
    """Coefficients of (1-B)^d (1-B^s)."""
    poly = np.array([1.0])
    for _ in range(d):
        poly = np.convolve(poly, [1.0, -1.0])
    if s:
        poly = np.convolve(poly, np.r_[1.0, np.zeros(s - 1), -1.0])
    return poly


def _start(values: np.ndarray, lag: int, s: int) -> np.ndarray:
    """``values`` without outliers in the first ``lag``, which no prediction checks.

    Each is compared with the next two at its place of the cycle, so a peak
    that returns stays.
    """
    y, step = values.astype(float), s or 1
    change = values[step:] - values[:-step]
    limit = CLIP_MADS * 1.4826 * np.median(np.abs(change - np.median(change)))
    for t in range(lag if limit > 0 else 0):
        usual = np.median(values[t:t + 2 * step + 1:step])
        if abs(values[t] - usual) > limit:
            y[t] = usual
    return y


def _run_through(values: np.ndarray, m: dict):
    """One-step predictions, and the history a forecast starts from.

    An outlier enters the history with its expected value, so it moves no
    later prediction.  More than ``NEW_LEVEL`` outliers in a row are taken as
    they are: the series has moved to a new level.  So are more than that at
    one place of successive cycles, such as a new closing day.
    """
    d, s, c, phi, theta = m["d"], m["s"], m["c"], m["phi"], m["theta"]
    p, q = len(phi), len(theta)
    past = -_difference_poly(d, s)[1:]
    lag = len(past)
    mean_w = c / (1 - phi.sum()) if p and abs(1 - phi.sum()) > 1e-9 else c
    limit = CLIP_MADS * math.sqrt(m["sigma2"]) if m["sigma2"] > 0 else math.inf
    terms, ar, ma = _terms(past), _terms(phi), _terms(theta)
    y, values = _start(values, lag, s).tolist(), values.tolist()
    at_place, places = [0] * (s or 1), s or 1
    w, e = [float(mean_w)] * p, [0.0] * q
    predicted, in_a_row = [math.nan] * lag, 0
    for t in range(lag, len(y)):
        base = _weighted(terms, y, t)
        expected = c + _weighted(ar, w) + _weighted(ma, e)
        predicted.append(expected + base)
        miss = values[t] - predicted[t]
        in_a_row = in_a_row + 1 if abs(miss) > limit else 0
        at_place[t % places] = at_place[t % places] + 1 if in_a_row else 0
        if s and in_a_row <= NEW_LEVEL < at_place[t % s]:
            # The earlier ones were no outliers either; the cycle has changed.
            y[t - NEW_LEVEL * s:t:s] = values[t - NEW_LEVEL * s:t:s]
            base = _weighted(terms, y, t)
            miss = y[t] - base - expected
        elif 0 < in_a_row <= NEW_LEVEL:
            y[t], miss = predicted[t], 0.0
        w.append(y[t] - base)
        e.append(max(-limit, min(limit, miss)))
    return np.array(predicted), y, w, e


def one_step(values: np.ndarray, m: dict, run: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
    """In-sample one-step predictions and their stderr; ``run`` is what ``_run_through`` returned, if known."""
    if m["status"] == "constant":
        return np.full(len(values), m["level"]), np.zeros(len(values))
    predicted = (run or _run_through(values, m))[0]
    return predicted, np.where(np.isnan(predicted), np.nan, math.sqrt(m["sigma2"]))


def forecast(values: np.ndarray, m: dict, h: int, run: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Point forecasts and standard errors for 1..h steps ahead; ``run`` as in ``one_step``."""
    if h <= 0:
        return np.array([]), np.array([])
    if m["status"] == "constant":
        return np.full(h, m["level"]), np.zeros(h)
    d, s, phi, theta = m["d"], m["s"], m["phi"], m["theta"]
    terms, ar, ma = _terms(-_difference_poly(d, s)[1:]), _terms(phi), _terms(theta)
    _, y, w, e = run or _run_through(values, m)
    n, y, w, e = len(y), y[:], w[:], e[:]
    for _ in range(h):
        w.append(m["c"] + _weighted(ar, w) + _weighted(ma, e))
        e.append(0.0)
        y.append(w[-1] + _weighted(terms, y))
    psi = psi_weights(phi, theta, d, s, h)
    return np.array(y[n:]), np.sqrt(m["sigma2"] * np.cumsum(psi ** 2))


# ---------------------------------------------------------------- Spark side

def _times_after(start: dt.datetime, number: int, granularity: str, h: int) -> np.ndarray:
    """When the ``h`` steps after a step begin, counted from the series' start as in ``steps.step_start``."""
    numbers = np.arange(number + 1, number + 1 + h)
    if granularity in MONTHS:
        return np.array([pd.Timestamp(start) + pd.DateOffset(months=MONTHS[granularity] * int(n)) for n in numbers],
                        "datetime64[us]")
    return np.datetime64(start, "us") + (numbers * MICROS[granularity]).astype("timedelta64[us]")


def _each_series(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The columns of one series after another, from batches sorted by series; a series may go on in the next batch."""
    def joined(parts: list[pa.RecordBatch]) -> dict:
        columns = {name: np.concatenate([part[name].to_numpy(zero_copy_only=False) for part in parts])
                   for name in ("date_col", "metric", "interpolated", "step")}
        return columns | {name: parts[0][name][0].as_py() for name in ("group_cols", "granularity", "start", "ahead")}

    parts: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch["group_cols"].dictionary_encode("encode").indices.to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)] if len(keys) else []
        for first, after in zip(cuts, cuts[1:]):
            part = batch.slice(first, after - first)
            if parts and parts[0]["group_cols"][0].as_py() != part["group_cols"][0].as_py():
                yield joined(parts)
                parts = []
            parts.append(part)
    if parts:
        yield joined(parts)


def _fit_one(series: dict) -> tuple[dict, list[np.ndarray] | None]:
    """The model row of a series, and its bands as the columns of ``BAND_SCHEMA`` after the key, if it has any."""
    times, vals = series["date_col"].astype("datetime64[us]"), series["metric"].astype(float)
    g, start, horizon = series["granularity"], series["start"], series["ahead"]
    try:
        m = fit_series(vals, g)
    except Exception as err:  # a failing series gets a status, never fails the job
        m = {"status": f"error: {type(err).__name__}", "n": len(vals)}
    model_row = {"group_cols": series["group_cols"], "status": m["status"], "n_points": int(m.get("n", 0)),
                 "p": m.get("p"), "d": m.get("d"), "q": m.get("q"),
                 "seasonal_period": m.get("s"),
                 "ar": [float(v) for v in m.get("phi", [])] if "phi" in m else None,
                 "ma": [float(v) for v in m.get("theta", [])] if "theta" in m else None,
                 "intercept": m.get("c", m.get("level")), "sigma2": m.get("sigma2", 0.0 if m["status"] == "constant" else None),
                 "aicc": m.get("aicc"), "start": start, "granularity": g}
    if m["status"] not in ("ok", "constant"):
        return model_row, None
    run = _run_through(vals, m) if m["status"] == "ok" else None
    pred, se = one_step(vals, m, run)
    known = ~(series["interpolated"].astype(bool) | np.isnan(se))
    fc, fse = forecast(vals, m, horizon, run)
    ahead = _times_after(start, int(series["step"][-1]), g, horizon)
    n = int(known.sum())
    if not n + horizon:
        return model_row, None
    return model_row, [np.concatenate(pair) for pair in (
        (times[known], ahead), (vals[known], np.full(horizon, np.nan)), (pred[known], fc), (se[known], fse),
        (np.ones(n, bool), np.zeros(horizon, bool)), (np.zeros(n, np.int64), np.arange(1, horizon + 1)))]


def _fitted_batch(fits: list[tuple[dict, list[np.ndarray] | None]]) -> pa.RecordBatch:
    """The band rows of several series; the first row of each also has its model."""
    none = [np.array(["NaT"], "datetime64[us]"), *[np.array([np.nan])] * 3, np.array([False]), np.array([0])]
    sizes = np.array([len(bands[0]) if bands else 1 for _, bands in fits])
    owner = np.repeat(np.arange(len(fits)), sizes)
    empty = np.array([bands is None for _, bands in fits])[owner]
    # NaN, such as the metric of a step to come, is stored as NULL.
    columns = [pa.array(np.concatenate([(bands or none)[i] for _, bands in fits]), field.type, mask=empty, from_pandas=True)
               for i, field in enumerate(list(BAND_ARROW)[1:])]
    keys = pa.array([model["group_cols"] for model, _ in fits], pa.string()).take(pa.array(owner))
    models = pa.array([model for model, _ in fits], pa.struct(MODEL_ARROW)).take(
        pa.array(owner, mask=np.diff(owner, prepend=-1) == 0))
    return pa.RecordBatch.from_arrays([keys, *columns, models], [*BAND_ARROW.names, "model"])


def fit_and_band(grid: DataFrame, granularity: str | Column, horizon: int | Column, num_partitions: int | None = None):
    """Fit every series of a regular grid; return (model rows, band rows).

    ``grid`` is a ``numbered_grid``; each series' model keeps its start and
    granularity, so that later points find their steps.  Series
    are hash-partitioned on their key with an explicit partition count so
    the CPU-heavy fits spread over all cores.  Each series' result is its
    band rows (training points and ``horizon`` future steps), then split
    into the model and band tables.  Series may differ in
    granularity and horizon, if these are given as columns of ``grid``.
    """
    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fits, size = [], 0
        for series in _each_series(batches):
            fits.append(_fit_one(series))
            size += len(fits[-1][1][0]) if fits[-1][1] else 1
            if size >= BATCH_ROWS:
                yield _fitted_batch(fits)
                fits, size = [], 0
        if fits:
            yield _fitted_batch(fits)

    schema = T.StructType(BAND_SCHEMA.fields + [T.StructField("model", MODEL_SCHEMA)])
    parts = num_partitions or int(grid.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (grid.withColumns({"granularity": F.lit(granularity), "ahead": F.lit(horizon)}).repartition(parts, "group_cols")
            .sortWithinPartitions("group_cols", "date_col").mapInArrow(fitted, schema))


def split_fit(result: DataFrame) -> tuple[DataFrame, DataFrame]:
    models = result.where(F.col("model").isNotNull()).select("model.*")
    bands = result.where(F.col("date_col").isNotNull()).drop("model")
    return models, bands
