"""From raw documents to a deduplicated, mixed and tokenised training corpus.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps;
the last adds their token ids.  ``run`` writes what a stage returns and gives
it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vigil.llm import bpe, mixing, near_duplicates, quality, site_lines
from vigil.llm.queries import tokenizer_file
from vigil.llm.stored import stored
from vigil.sources.tables import read_table

# Lines of one source's boilerplate are in about 9% to 13% of its documents, other lines in under 5%.
LINE_RATIO = 0.05


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs, quality.fit_model(docs, read_table(spark, folder, "labels")))


def without_site_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the lines that a source repeats in over a twentieth of its documents."""
    cut = site_lines.drop_site_lines(docs, F.col("source"), ratio=LINE_RATIO).drop("n_dropped")
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and sample documents until the sources have their target weights."""
    return mixing.mix(docs)


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text."""
    return bpe.encode(docs, tokenizer_file())


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", without_site_lines),
    ("near-duplicate removal", one_of_each),
    ("source mixing", mixed),
    ("tokenisation", tokenised),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)
