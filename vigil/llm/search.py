"""Ranked search of all documents for a set of queries, by range maxima over posting lists.

A shard of documents keeps, for each query term, the list of documents that
hold it with the term's impact on their score.  Over these lists lie sparse
tables that give the largest impact in any range.  Their sum bounds the score of
all documents in an interval.  A query takes the intervals with the highest
bounds first: it scores the document where one term has its largest impact and
cuts the interval there.  It ends when no interval can hold a better document
than those found.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from vigil.llm.batches import slices, with_fields
from vigil.llm.stored import stored

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
BEST = 50
# Queries answered in one pass over the documents; more take further passes.
QUERY_BLOCK = 5_000
# Documents and postings a task searches at once.
SHARD_DOCS, SHARD_POSTINGS = 200_000, 8_000_000
# Intervals cut in one step, so that numpy works on many at once.
CUTS = 256


def terms_of(text: str | None) -> list[str]:
    """The terms of a text, A-Z lower-cased."""
    return TERM.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")) if text else []


def postings(docs: DataFrame, numbers: dict[str, int]) -> DataFrame:
    """``doc_id``, number of terms ``n``, and ``terms`` (by number) with their ``times`` of each document."""
    picked = docs.select("doc_id", "text")

    def run(batches):
        for batch in slices(batches, 1):
            sizes, starts, terms, times = [], [0], [], []
            for text in batch.column(1).to_pylist():
                found = terms_of(text)
                sizes.append(len(found))
                held = Counter(filter(numbers.__contains__, found))
                terms += map(numbers.__getitem__, held)
                times += held.values()
                starts.append(len(terms))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 *(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(v, pa.int32())) for v in (terms, times))],
                names=["doc_id", "n", "terms", "times"])

    return picked.mapInArrow(run, with_fields(picked.select("doc_id").schema, "n long, terms array<int>, times array<int>"))


@dataclass
class Corpus:
    """What a score needs to know of all documents."""
    documents: int
    terms: int
    weights: np.ndarray                      # of each term number

    def impacts(self, term: np.ndarray, times: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What a term adds to the score of a document of ``sizes`` terms that holds it ``times``."""
        length = 50 + 50 * sizes * self.documents // self.terms
        return self.weights[term] * (1_000_000_000 * times // (1_000 * times + 20 * length))


def corpus_of(found: DataFrame, terms: int) -> Corpus:
    """Count documents and terms; one row for each query term comes to the driver."""
    total = found.agg(F.count(F.when(F.col("n") > 0, 1)).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holding = np.zeros(terms, np.int64)
    for row in found.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    n = total["docs"]
    return Corpus(n, max(total["terms"], 1),
                  np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(held) + 1))) for held in holding], np.int64))


class Shard:
    """Posting lists of some documents, ordered by term, then document."""

    def __init__(self, starts: np.ndarray, terms: np.ndarray, times: np.ndarray, sizes: np.ndarray, corpus: Corpus):
        self.n = len(sizes)
        doc = np.repeat(np.arange(self.n), np.diff(starts))
        order = np.argsort(terms, kind="stable")
        self.docs = doc[order]
        self.impacts = corpus.impacts(terms, times, sizes[doc])[order]
        self.first = np.searchsorted(terms[order], np.arange(len(corpus.weights) + 1))

    def search(self, terms: list[int], most: int) -> tuple[np.ndarray, np.ndarray]:
        """The best documents for a query and their scores, ties in the order of the documents."""
        terms = [t for t in terms if self.first[t] < self.first[t + 1]]
        if not terms:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        lists = [slice(self.first[t], self.first[t + 1]) for t in terms]
        impacts = np.concatenate([self.impacts[p] for p in lists])
        docs = np.concatenate([self.docs[p] for p in lists])
        ends = np.cumsum([p.stop - p.start for p in lists])
        # Where a document would stand in each list: documents are numbered on from list to list.
        keys = docs + np.repeat(np.arange(len(lists)) * self.n, np.diff(ends, prepend=0))
        offset = (np.arange(len(lists)) * self.n)[:, None]

        # Row j of the table: where the largest of 2**j impacts from here on stands, the first on ties.
        table = [np.arange(len(impacts))]
        while 2 ** len(table) <= int(np.diff(ends, prepend=0).max()):
            step = 2 ** (len(table) - 1)
            one, two = table[-1][:-step], table[-1][step:]
            table.append(np.where(impacts[one] >= impacts[two], one, two))
        begins = np.cumsum([0, *map(len, table[:-1])])
        table = np.concatenate(table)

        def largest(low: np.ndarray, high: np.ndarray):
            """For list x interval: the largest impact from ``low`` to ``high`` (exclusive) and its place."""
            some = high > low
            level = np.frexp(np.maximum(high - low, 1))[1] - 1
            one = table[np.where(some, begins[level] + low, 0)]
            two = table[np.where(some, begins[level] + high - (1 << level), 0)]
            place = np.where(impacts[one] >= impacts[two], one, two)
            return np.where(some, impacts[place], 0), place

        def bounded(low: np.ndarray, high: np.ndarray, start: np.ndarray):
            """Intervals with their bounds and the documents to cut them at."""
            values, places = largest(low, high)
            cut = docs[places[values.argmax(axis=0), np.arange(values.shape[1])]]
            return low, high, start, values.sum(axis=0), cut

        waiting = bounded(np.append(0, ends[:-1])[:, None], ends[:, None], np.zeros(1, np.int64))
        best, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        while True:
            low, high, start, bound, cut = waiting
            hopeful = bound > 0
            if len(best) == most:
                hopeful &= (bound > scores[-1]) | ((bound == scores[-1]) & (start < best[-1]))
            if not hopeful.any():
                return best, scores
            waiting = [part[..., hopeful] for part in waiting]
            bound = waiting[3]
            first = np.zeros(len(bound), bool)
            first[np.argpartition(-bound, CUTS)[:CUTS] if len(bound) > CUTS else slice(None)] = True
            low, high, start, _, cut = (part[..., first] for part in waiting)
            place = np.searchsorted(keys, offset + cut)
            held = keys[np.minimum(place, len(keys) - 1)] == offset + cut
            score = np.where(held, impacts[np.minimum(place, len(keys) - 1)], 0).sum(axis=0)
            best, scores = np.append(best, cut), np.append(scores, score)
            order = np.lexsort((best, -scores))[:most]
            best, scores = best[order], scores[order]
            parts = bounded(np.hstack([low, place + held]), np.hstack([place, high]), np.append(start, cut + 1))
            waiting = [np.concatenate([old[..., ~first], new], axis=-1) for old, new in zip(waiting, parts)]


def _shards(batches) -> Iterator[pa.Table]:
    """Gather batches until they hold a shard's documents or postings."""
    held, docs, postings_held = [], 0, 0
    for batch in batches:
        held.append(batch)
        docs += batch.num_rows
        postings_held += len(batch.column(2).flatten())
        if docs >= SHARD_DOCS or postings_held >= SHARD_POSTINGS:
            yield pa.Table.from_batches(held)
            held, docs, postings_held = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


def _search_block(docs: DataFrame, queries: list[tuple], id_field, most: int) -> DataFrame:
    asked = [(key, sorted(set(terms_of(text)))) for key, text in queries]
    numbers = {t: i for i, t in enumerate(sorted({t for _, terms in asked for t in terms}))}
    asked = [(key, [numbers[t] for t in terms]) for key, terms in asked]
    found = stored(postings(docs, numbers), "postings")
    corpus = corpus_of(found, len(numbers))
    keys = [key for key, _ in asked]

    def run(batches):
        for table in _shards(batches):
            # Documents in the order in which ties are dealt.
            table = table.sort_by([("doc_id", "ascending")]).combine_chunks()
            terms, times = (table.column(c).combine_chunks() for c in ("terms", "times"))
            shard = Shard(np.append(0, np.cumsum(terms.value_lengths().to_numpy(zero_copy_only=False))),
                          terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64),
                          table.column("n").to_numpy(), corpus)
            for i, (_, wanted) in enumerate(asked):
                best, scores = shard.search(wanted, most)
                if len(best):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(best), i, np.int32)), table.column("doc_id").take(pa.array(best)).combine_chunks(),
                         pa.array(scores)], names=["query", "doc_id", "score"])

    hits = found.mapInArrow(run, with_fields(found.select().schema, "query int")
                            .add(found.schema["doc_id"]).add("score", "long"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    names = docs.sparkSession.createDataFrame(list(enumerate(keys)), with_fields(found.select().schema, "query int").add(
        "item_id", id_field.dataType))
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, most: int = BEST) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``most`` best documents for each query.

    ``queries`` has ``item_id`` and ``text``.  A document's score sums, over the
    distinct terms of the query, the weight of the term (higher for rarer ones)
    times a share that grows with its number in the document and shrinks with
    the document's length.  Documents without any of the terms are no hits, nor
    are those that only share terms that nearly all documents hold.  Equal
    scores rank by ``doc_id``, null last.  A null or empty text has no terms;
    repeated rows are hits, or queries, of their own.
    """
    rows = ((r["item_id"], r["text"]) for r in queries.select("item_id", "text").toLocalIterator())
    result = None
    while block := list(islice(rows, QUERY_BLOCK)):
        found = _search_block(docs, block, queries.schema["item_id"], most)
        result = found if result is None else result.union(found)
    return result if result is not None else _search_block(docs, [], queries.schema["item_id"], most)
