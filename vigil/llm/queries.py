"""Reports of the corpus operators over a folder of Parquet tables.

Each function takes ``(spark, folder)``, reads whole tables and returns one
row per document, page or found neighbour.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from vigil.llm import (bpe, jaccard_join, langid, mixing, near_duplicates, quality, repeats, search, sharding, site_lines,
                       toxicity, vantage)
from vigil.llm.stored import stored
from vigil.sources.tables import read_table

# Skips a branch whose nearest possible point is not clearly nearer than the worst neighbour found.
PRUNING = 1.2


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each text's token ids and of their decoding."""
    return bpe.round_trip_digests(read_table(spark, folder, "documents"), tokenizer_file())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each text, by a model fitted on two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return langid.detect_documents(docs, langid.fit_model(docs))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each text, learned from confirmed toxic and unlabelled texts."""
    docs = read_table(spark, folder, "documents")
    return toxicity.score_documents(docs, toxicity.fit_model(docs, read_table(spark, folder, "labels")))


def pages_without_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text of each page without the lines its host repeats."""
    pages = read_table(spark, folder, "pages").select(
        "page_id", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"),
        site_lines.html_lines(F.col("html")).alias("text"))
    # Stored, as the pages are read several times and their text takes long to extract.
    return site_lines.drop_site_lines(stored(pages, "pages"), F.col("host"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    return vantage.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0,
                                      factor=PRUNING)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each text loses when strings of 200 bytes that occur twice are cut out."""
    return repeats.removal_report(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each text, and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents")
    return quality.judge(docs, quality.fit_model(docs, read_table(spark, folder, "labels")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_report(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of each document, and the one that stays."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents")).drop("text_key")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document in a shuffled corpus."""
    return sharding.shard_report(read_table(spark, folder, "documents"))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents that each document is linked to by four fifths of their shingles."""
    return jaccard_join.linked_documents(read_table(spark, folder, "documents"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty best documents for the text of each benchmark item."""
    return search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
