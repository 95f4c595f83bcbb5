"""Statistical column expressions: prediction bands and their probabilities."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abramowitz and Stegun 7.1.26: erf(x) ~ 1 - (a1 t + ... + a5 t^5) exp(-x^2),
# t = 1 / (1 + p x), absolute error below 1.5e-7.  The coefficients are the
# published constants of that formula.
ERF_P = 0.3275911
ERF_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)

DEFAULT_THRESHOLD = 0.95


def erf(x: Column) -> Column:
    """erf of a non-negative-or-negative double column (odd extension)."""
    ax = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(ERF_P) * ax)
    poly = F.lit(0.0)
    for a in reversed(ERF_A):
        poly = (poly + F.lit(a)) * t
    y = F.lit(1.0) - poly * F.exp(-(ax * ax))
    return F.when(x < 0, -y).otherwise(y)


def band_z(threshold: float | None) -> float:
    """Two-sided standard normal quantile for a probability threshold."""
    t = DEFAULT_THRESHOLD if threshold is None or math.isnan(threshold) else float(threshold)
    return NormalDist().inv_cdf((1.0 + t) / 2.0)


def anomaly_probability(metric: Column, expected: Column, stderr: Column) -> Column:
    """P(|X - expected| < |metric - expected|) under N(expected, stderr^2).

    A zero standard error gives 0 on equality and 1 otherwise.
    """
    dev = F.abs(metric - expected)
    return (F.when(stderr == 0, F.when(dev == 0, F.lit(0.0)).otherwise(F.lit(1.0)))
            .otherwise(erf(dev / (stderr * F.lit(math.sqrt(2.0))))))


def band_columns(metric: Column, expected: Column, stderr: Column, z: float | Column) -> dict:
    """Bounds, anomaly flag and probability for a band ``expected ± z·stderr``.

    Non-finite metrics are unscorable: every output is NULL for them.
    """
    zc = z if isinstance(z, Column) else F.lit(float(z))
    lower = expected - zc * stderr
    upper = expected + zc * stderr
    finite = metric.isNotNull() & ~F.isnan(metric) & (F.abs(metric) != F.lit(float("inf")))
    return {
        "lower_bound": lower,
        "upper_bound": upper,
        "is_anomaly": F.when(finite, (metric < lower) | (metric > upper)),
        "anomaly_probability": F.when(finite, anomaly_probability(metric, expected, stderr)),
    }
