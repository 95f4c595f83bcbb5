"""Sample-size estimate for line amounts: the shuffle and split, the
convergence curve of each sample, the overall estimate and one per shop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import sampling
from vigil.sources.tables import read_table

SEED = 42
NUM_TESTS = 10
SHOP_NUM_TESTS = 5
NOISE_FLOOR = 1


def _lines(spark, base):
    return read_table(spark, base, "order_lines")


def split_samples(spark: SparkSession, base: str) -> DataFrame:
    """Line amounts shuffled repeatably and dealt into disjoint samples."""
    return sampling.split_samples(_lines(spark, base), "amount", NUM_TESTS, SEED, "line_id")


def convergence_curve(spark: SparkSession, base: str) -> DataFrame:
    """Running mean of each sample and its relative step-to-step change."""
    return sampling.convergence_curve(split_samples(spark, base), "amount")


def stat_significance(spark: SparkSession, base: str, noise_floor: int = NOISE_FLOOR) -> DataFrame:
    """Typical sample size at which one more line moves the mean by the noise floor."""
    return sampling.sample_size(convergence_curve(spark, base), noise_floor)


def sample_size_by_shop(spark: SparkSession, base: str, noise_floor: int = NOISE_FLOOR) -> DataFrame:
    """The same estimate for each shop's line amounts."""
    return sampling.estimate_sample_size(_lines(spark, base), "amount", noise_floor,
                                         SHOP_NUM_TESTS, SEED, "line_id", ["shop_id"])
