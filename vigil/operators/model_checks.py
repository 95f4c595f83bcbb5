"""What the automatic model and its holiday calendar bring, measured per series.

Each series is one group of steps of any frequency, so the series of all alerts
are fitted in one pass.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.stats import band_z
from vigil.operators import arima, holidays, steps

SERIES = ["alert_name", "group_cols"]
# Points a forecast is judged on, and the least number it is fitted to.
TEST_POINTS, LEAST_TRAINING = 7, 14


def with_holiday_effects(points: DataFrame, calendar: DataFrame, alerts: list, known: DataFrame | None = None) -> DataFrame:
    """``points`` with the ``effect`` of the holidays of their alert's region on their day, 0 without one.

    Effects are learned from ``known`` points (by default from all) of series
    with steps of a day or less.
    """
    key = F.concat_ws(":", *SERIES).alias("group_cols")
    learned = (points if known is None else known).where(F.col("granularity").isin(list(holidays.DAY_LEVEL)))
    by_region: dict[str, list[str]] = {}
    for alert in alerts:
        by_region.setdefault(alert.region, []).append(alert.alert_name)
    parts = []
    for region, names in by_region.items():
        of_region = learned.where(F.col("alert_name").isin(names)).select(key, "date_col", "metric")
        parts.append(holidays.day_effects(holidays.holiday_effects(of_region, calendar, region), calendar, region))
    effects = reduce(DataFrame.unionByName, parts).withColumnRenamed("group_cols", "_series")
    return (points.withColumn("_series", key).withColumn("day", F.to_date("date_col"))
            .join(effects, ["_series", "day"], "left").drop("_series", "day")
            .withColumn("effect", F.coalesce("effect", F.lit(0.0))))


def on_holidays(points: DataFrame, calendar: DataFrame, alerts: list) -> DataFrame:
    """``points`` with ``on_holiday``: whether a step overlaps a named holiday of its alert's region."""
    regions = points.sparkSession.createDataFrame([(a.alert_name, a.region.strip().upper()) for a in alerts],
                                                  "alert_name string, region string")
    named = (calendar.where(F.col("holiday").isNotNull())
             .select(F.upper(F.trim("region")).alias("region"), "day").distinct())
    after = steps.step_start(F.col("start"), F.col("step") + 1, F.col("granularity"))
    last = F.to_date(after - F.expr("interval 1 microsecond"))
    hit = (points.select(*SERIES, "step", F.explode(F.sequence(F.to_date("date_col"), last)).alias("day"))
           .join(regions, "alert_name").join(named, ["region", "day"], "left_semi")
           .select(*SERIES, "step").distinct().withColumn("on_holiday", F.lit(True)))
    return points.join(hit, [*SERIES, "step"], "left").withColumn("on_holiday", F.coalesce("on_holiday", F.lit(False)))


def _on_grid(number: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Values at every step from the first to the last, gaps interpolated."""
    return np.interp(np.arange(number[0], number[-1] + 1), number, values)


def _covered(number: np.ndarray, values: np.ndarray, granularity: str, z: float) -> float | None:
    full = _on_grid(number, values)
    model = arima.fit_series(full, granularity)
    if model["status"] not in ("ok", "constant"):
        return None
    expected, stderr = (part[number - number[0]] for part in arima.one_step(full, model))
    banded = ~np.isnan(expected)
    return float(np.mean(np.abs(values - expected)[banded] <= z * stderr[banded])) if banded.any() else None


def holiday_coverage(points: DataFrame, calendar: DataFrame, alerts: list) -> DataFrame:
    """Per series, the share of training steps inside the band of a model with and without holiday effects."""
    limits = {a.alert_name: band_z(a.anomaly_threshold) for a in alerts}

    def fit_twice(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("step")
        number, values, effect = (series[c].to_numpy() for c in ("step", "metric", "effect"))
        alert, key, granularity = series[[*SERIES, "granularity"]].iloc[0]
        plain = _covered(number, values, granularity, limits[alert])
        adjusted = _covered(number, values - effect, granularity, limits[alert]) if effect.any() else plain
        return pd.DataFrame([(alert, key, len(series), int(series["on_holiday"].sum()), adjusted, plain)],
                            columns=["alert_name", "group_cols", "points", "holiday_points", "coverage_with", "coverage_without"])

    rows = on_holidays(with_holiday_effects(points, calendar, alerts), calendar, alerts)
    return (rows.select(*SERIES, "granularity", "step", "metric", "effect", "on_holiday").groupBy(*SERIES)
            .applyInPandas(fit_twice, "alert_name string, group_cols string, points long, holiday_points long, "
                                      "coverage_with double, coverage_without double"))


def forecast_skill(points: DataFrame, calendar: DataFrame, alerts: list) -> DataFrame:
    """Per series, the model's forecast error over its last points against that of repeating the last value before."""
    latest = Window.partitionBy(*SERIES).orderBy(F.desc("step"))
    dealt = points.withColumn("test", F.row_number().over(latest) <= TEST_POINTS)

    def judge(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("step")
        train, test = series[~series["test"]], series[series["test"]]
        columns = ["alert_name", "group_cols", "train_points", "naive_error", "model_error", "skill"]
        if len(train) < LEAST_TRAINING:
            return pd.DataFrame(columns=columns)
        alert, key, granularity = series[[*SERIES, "granularity"]].iloc[0]
        number, values = train["step"].to_numpy(), train["metric"].to_numpy()
        full = _on_grid(number, values - train["effect"].to_numpy())
        model = arima.fit_series(full, granularity)
        actual, ahead = test["metric"].to_numpy(), test["step"].to_numpy() - number[-1]
        naive, error = float(np.mean(np.abs(actual - values[-1]))), None
        if model["status"] in ("ok", "constant"):
            expected = arima.forecast(full, model, int(ahead[-1]))[0][ahead - 1] + test["effect"].to_numpy()
            error = float(np.mean(np.abs(actual - expected)))
        skill = 1 - error / naive if error is not None and naive else None
        return pd.DataFrame([(alert, key, len(train), naive, error, skill)], columns=columns)

    rows = with_holiday_effects(dealt, calendar, alerts, dealt.where("not test"))
    return (rows.select(*SERIES, "granularity", "step", "metric", "effect", "test").groupBy(*SERIES)
            .applyInPandas(judge, "alert_name string, group_cols string, train_points long, naive_error double, "
                                  "model_error double, skill double"))
