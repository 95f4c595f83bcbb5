"""Quality rules: two fixed limits, then boosted trees over document statistics.

Words are runs of characters other than space and 0x09-0x0D.  A text is
rejected outright when it has under 20 words or when over 30% of its words lie
in 8-word passages that occur twice in it; the trees judge the rest.  Null and
empty texts have no words and are rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from vigil.llm import trees
from vigil.llm.batches import may_learn, slices, with_fields

LEAST_WORDS, WINDOW, MOST_REPEATED = 20, 8, 30
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
# Labelled documents a model is fitted on, at most.
SAMPLE_ROWS = 6_000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# More of these never makes a document look better: symbols, repeated lines and repeated passages.
MONOTONE = {2: -1, 3: -1, 4: -1}

_rng = np.random.default_rng(8)
_PLACE = _rng.integers(1, 2**62, WINDOW, dtype=np.int64) * 2 + 1


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in windows of eight that occur twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashed = np.fromiter(map(hash, words), np.int64, len(words))
    windows = np.zeros(n, np.int64)
    for place in range(WINDOW):
        windows += hashed[place:n + place] * _PLACE[place]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts named in ``COUNTS`` and the features the trees read."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    n = len(words)
    byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    chars = int(len(text or "") - byte[9:14].sum() - byte[32])
    counts = [n, chars, int(byte[SYMBOLS].sum()), len(lines) - len(set(lines)), repeated_words(words)]
    per = 1 / max(n, 1)
    features = [np.log1p(n), chars * per, counts[2] * per, counts[3] / max(len(lines), 1),
                counts[4] * per, byte[65:91].sum() / max(chars, 1), byte[48:58].sum() / max(chars, 1),
                byte[33] * per, (byte[44] + byte[46]) * per, len(set(words)) * per, n / max(len(lines), 1)]
    return counts, features


def document_statistics(df: DataFrame, text: str = "text",
                        model: trees.Forest | None = None) -> DataFrame:
    """``df`` without ``text``, with the counts, the features and, given a model, the probability of good quality."""
    at = df.columns.index(text)
    others = [c for c in df.columns if c != text]

    def run(batches):
        for batch in slices(batches, at):
            rows = [statistics(t) for t in batch.column(at).to_pylist()]
            counts = np.array([r[0] for r in rows], np.int64)
            features = np.array([r[1] for r in rows], np.float64)
            good = model.probability(features) if model else np.full(len(rows), np.nan)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(batch.num_columns) if i != at), *map(pa.array, counts.T),
                 pa.array(features.tolist(), pa.list_(pa.float64())), pa.array(good)],
                names=[*others, *COUNTS, "features", "p_good"])

    counted = ", ".join(f"{name} long" for name in COUNTS)
    return df.mapInArrow(run, with_fields(df.select(*others).schema,
                                          f"{counted}, features array<double>, p_good double"))


def fit_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> trees.Forest:
    """Fit the trees on at most ``sample_rows`` labelled documents, picked by a hash of their key.

    Held-out documents are never used.  ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad); rows without a label are left out.
    """
    sample = (labels.select("doc_id", "quality")
              .filter(may_learn(F.col("doc_id")) & F.col("quality").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "quality").limit(sample_rows)
              .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    rows = (document_statistics(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
            .select("doc_id", "quality", "features")
            .orderBy(F.xxhash64("doc_id"), "features").limit(sample_rows).toPandas())
    features = np.stack(rows["features"]) if len(rows) else np.empty((0, 0))
    return trees.fit(features, rows["quality"].to_numpy(float), MONOTONE)


def judge(docs: DataFrame, model: trees.Forest, least: float = 0.5) -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` of every document."""
    base_failed = ((F.col("n_words") < LEAST_WORDS)
                   | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    return (document_statistics(docs.select("doc_id", "text"), model=model)
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~base_failed & (F.col("p_good") >= least))
            .drop("features"))


def keep_good(docs: DataFrame, model: trees.Forest, least: float = 0.5) -> DataFrame:
    """The documents that pass both the limits and the trees, with all their columns."""
    at = docs.columns.index("text")

    def run(batches):
        for batch in slices(batches, at):
            rows = [statistics(t) for t in batch.column(at).to_pylist()]
            n, repeated = np.array([(r[0][0], r[0][4]) for r in rows]).T
            good = model.probability(np.array([r[1] for r in rows])) >= least
            yield batch.filter(pa.array(
                good & (n >= LEAST_WORDS) & (100 * repeated <= MOST_REPEATED * n)))

    return docs.mapInArrow(run, docs.schema)
