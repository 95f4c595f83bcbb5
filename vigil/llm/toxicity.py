"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

The classifier is linear in how densely a text uses certain words and word
beginnings.  It is trained with the non-negative positive-unlabelled risk:
unlabelled text holds toxic texts at a known rate (the class prior), so their
expected share is subtracted from the risk of calling unlabelled text toxic,
and a batch where that difference turns negative pushes the weights back
instead of on.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from vigil.llm.batches import held_out, may_learn, slices, with_fields

LETTERS = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)
# Texts a model is fitted on, at most: confirmed toxic, and unlabelled.
TOXIC_SAMPLE, OPEN_SAMPLE = 1_500, 3_000
# A feature must occur in so many toxic texts, and in so many standard deviations more than expected.
LEAST_TEXTS, LEAST_EXCESS = 4, 4.0
PENALTY = 1e-4
MEMORY_WORDS = 500_000


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float


def word_features(word: str) -> list[str]:
    return [word + " "] + [word[:n] for n in BEGINNINGS if len(word) >= n]


def _words(text: str | None) -> list[str]:
    return LETTERS.findall(text.lower()) if text else []


def _texts_with(texts: list[str], among: dict[str, int] | None = None) -> Counter:
    """How many of the texts have each feature, or each of those in ``among``."""
    seen = Counter()
    for text in texts:
        found = {f for word in set(_words(text)) for f in word_features(word)}
        seen.update(found if among is None else found & among.keys())
    return seen


def fit(toxic: list[str], unlabelled: list[str], prior: float, steps: int = 300) -> ToxicityModel:
    """Train on the two sets; ``prior`` is the share of toxic texts in the unlabelled one.

    Without toxic examples every text scores as the prior.
    """
    prior = float(np.clip(prior, 1e-3, 0.999))
    bias = float(np.log(prior / (1 - prior)))
    if not toxic or not unlabelled:
        return ToxicityModel({}, bias)
    n = len(toxic)
    in_toxic = _texts_with(toxic)
    often = {f: i for i, f in enumerate(sorted(f for f, k in in_toxic.items() if k >= LEAST_TEXTS))}
    in_open = _texts_with(unlabelled, often)
    # Keep what toxic texts hold clearly more often than the unlabelled ones.
    excess = {}
    for f in often:
        expected = n * in_open[f] / len(unlabelled)
        excess[f] = (in_toxic[f] - expected) / np.sqrt(expected + 1)
    names = [f for f in often if excess[f] >= LEAST_EXCESS]
    columns_of = _WordColumns({f: i for i, f in enumerate(names)})
    x = np.zeros((n + len(unlabelled), len(names)))
    for row, text in zip(x, toxic + unlabelled):
        words = _words(text)
        for word, count in Counter(words).items():
            for column in columns_of[word]:
                row[column] += 100 * count / len(words)
    # The better attested a feature, the cheaper its weight: the penalty holds for scaled columns.
    scale = np.array([excess[f] for f in names]) / 10
    x *= scale
    # Weights start alike, so that every well attested feature begins on the toxic side.
    weights, p, u = np.full(len(names), 0.5), x[:n], x[n:]
    moment, square = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, steps + 1):
        on_p, on_u = (1 / (1 + np.exp(-np.clip(part @ weights + bias, -50, 50))) for part in (p, u))
        # Sigmoid loss: 1 - s for a toxic text, s for a clean one; its slope is s (1 - s).
        clean_risk = on_u.mean() - prior * on_p.mean()
        slope_p, slope_u = on_p * (1 - on_p) * prior / len(p), on_u * (1 - on_u) / len(u)
        of_p, of_u = (-2 * slope_p, slope_u) if clean_risk >= 0 else (slope_p, -slope_u)
        slope = np.append(of_p @ p + of_u @ u + PENALTY * weights, of_p.sum() + of_u.sum())
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        change = 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return ToxicityModel(dict(zip(names, (weights * scale).tolist())), float(bias))


class _WordColumns(dict):
    """The feature columns of a word, worked out when the word is first met."""

    def __init__(self, column: dict[str, int]):
        super().__init__()
        self.column = column

    def __missing__(self, word: str) -> list[int]:
        self[word] = found = [self.column[f] for f in word_features(word) if f in self.column]
        return found


class _WordWeights(dict):
    """A word's summed weights, worked out when the word is first met."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        total = sum(self.weights.get(f, 0.0) for f in word_features(word))
        if len(self) < MEMORY_WORDS:
            self[word] = total
        return total


def score(df: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """``df`` without ``text``, with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``).

    A text without words (or null) gets the score of the bias alone.
    """
    at = df.columns.index(text)
    others = df.drop(text, "score", "predicted")
    names = [*others.columns, "score", "predicted"]
    places = [df.columns.index(c) for c in others.columns]

    def run(batches):
        known = _WordWeights(model.weights)
        for batch in slices(batches, at):
            totals = []
            for body in batch.column(at).to_pylist():
                words = _words(body)
                totals.append(100 * sum(map(known.__getitem__, words)) / max(1, len(words)))
            scores = 1 / (1 + np.exp(-np.clip(np.array(totals) + model.bias, -500, 500)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in places), pa.array(scores),
                 pa.array((scores >= threshold).astype(np.int32))],
                names=names)

    return df.mapInArrow(run, with_fields(others.schema, "score double, predicted int"))


def fit_model(docs: DataFrame, labels: DataFrame, toxic_sample: int = TOXIC_SAMPLE,
              open_sample: int = OPEN_SAMPLE) -> ToxicityModel:
    """Fit on at most ``toxic_sample`` confirmed toxic and ``open_sample`` unlabelled documents.

    Both are picked by a hash of ``doc_id`` and leave out held-out documents.
    The class prior is the toxic share of all labelled documents open to learning.
    """
    open_to_learning = labels.filter(may_learn(F.col("doc_id")) & F.col("toxic").isNotNull())
    prior = open_to_learning.agg(F.avg("toxic")).first()[0]
    texts = docs.select("doc_id", "text").filter(may_learn(F.col("doc_id")) & F.col("text").isNotNull())
    toxic_ids = (open_to_learning.filter("toxic = 1").select("doc_id")
                 .orderBy(F.xxhash64("doc_id")).limit(toxic_sample).distinct())

    total = docs.filter(may_learn(F.col("doc_id"))).count()
    # A thin cut first, so that the ordered sample moves few texts.
    thin = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) <= (1 << 20) * min(1.0, 2 * open_sample / max(1, total)))

    def sample(rows: DataFrame, most: int) -> list[str]:
        return [r.text for r in rows.orderBy(F.hash("doc_id"), F.xxhash64("text")).limit(most)
                .select("text").toLocalIterator()]

    toxic = sample(texts.join(F.broadcast(toxic_ids), "doc_id", "left_semi"), toxic_sample)
    return fit(toxic, sample(thin, open_sample), prior if prior is not None else 0.0)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document."""
    return score(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model)
