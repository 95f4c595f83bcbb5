"""Reports on the bands that past trainings stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import trainings
from vigil.plans.result_reports import merged_results
from vigil.sources.tables import read_table


def model_band_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each series' bands moved with the alert's newest training."""
    return trainings.band_drift(read_table(spark, base, "model_bands"))


def forecast_accuracy_by_age(spark: SparkSession, base: str) -> DataFrame:
    """How each alert's forecasts worsen as its model ages."""
    return trainings.accuracy_by_age(read_table(spark, base, "model_bands"), merged_results(spark, base))
