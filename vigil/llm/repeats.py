"""Cut out byte strings that occur more than once, found with a run-length index.

A string of ``LENGTH`` bytes that occurs twice has the same smallest 32-byte
hash at the same place in both, its anchor.  So texts are cut into stretches
with one anchor each, and only stretches with equal anchors can share a string:

1. An anchor that occurs once has nothing repeated; where all stretches of an
   anchor are equal, all of it is.
2. Other stretches are gathered by anchor and indexed: their suffixes are
   sorted and the Burrows-Wheeler transform is run-compressed.  Only at the
   ends of its runs is the longest match with a neighbouring suffix measured;
   between them it shrinks by one with each byte, so a pass over the stretches
   gives every position's longest match elsewhere.
3. Positions with a match of ``LENGTH`` bytes or more go back to the texts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from vigil.llm.batches import slices, utf8, with_fields
from vigil.llm.blocks import groups, in_blocks
from vigil.llm.shingles import mix
from vigil.llm.stored import stored

LENGTH, ANCHOR = 200, 32
WINDOW = LENGTH - ANCHOR + 1
# Stretches of one anchor handled together; two such blocks fit the index's 21-bit positions.
BLOCK = 2_400
INDEX_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(6).integers(1, 2**63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, ``n`` at least."""
    if len(_powers[0]) < n:
        for i, factor in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n + n // 2, factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0], _powers[1]


def stretches(data: np.ndarray, offsets: np.ndarray):
    """Cut texts, given end to end, where the anchor of the window that starts there changes.

    Returns for each stretch its text's number, the first window's place in the
    text, the number of windows, the anchor and a hash of the bytes covered.
    """
    n, empty = len(data), np.empty(0, np.int64)
    if n < LENGTH:
        return empty, empty, empty, empty, empty
    power, inverse = _power(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTES[data] * power[:n], out=sums[1:])
    hashed = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[:n - ANCHOR + 1])
    least, step = hashed, 1
    while 2 * step <= WINDOW:
        least, step = np.minimum(least[:-step], least[step:]), 2 * step
    least = np.minimum(least[:len(least) - (WINDOW - step)], least[WINDOW - step:])

    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    whole = np.arange(len(least)) + LENGTH <= offsets[1:][text]
    change = np.ones(len(least) + 1, bool)
    # A stretch also ends behind the window that starts with its anchor.
    change[1:-1] = ((least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
                    | (hashed[:len(least) - 1] == least[:-1]))
    edges = np.flatnonzero(change)
    start, stop = edges[:-1], edges[1:]
    start, stop = start[whole[start]], stop[whole[start]]
    body = mix((sums[stop + LENGTH - 1] - sums[start]) * inverse[start] + (stop - start).astype(np.uint64))
    return text[start], start - offsets[text[start]], stop - start, least[start].view(np.int64), body.view(np.int64)


def longest_matches(data: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """For each place, the length of its longest match that starts elsewhere in ``data``.

    ``data`` holds byte values plus one, and 0 where ``cut`` marks the end of a
    stretch; matches may run across such ends.
    """
    n = len(data)
    bits = np.uint64(max(1, int(n).bit_length()))
    place = np.arange(n, dtype=np.uint64)
    low = (np.uint64(1) << bits) - np.uint64(1)

    def after(values, step):
        moved = np.zeros(n, np.uint64)
        moved[:max(0, n - step)] = values[step:]
        return moved

    key = data.astype(np.uint64)
    for step in (1, 2):
        key = (key << np.uint64(9 * step)) | after(key, step)
    ranks, reach = [], 4
    while True:
        ordered = np.sort((key << bits) | place)
        order, head = (ordered & low).astype(np.int64), ordered >> bits
        new = np.ones(n, np.uint64)
        new[1:] = head[1:] != head[:-1]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(new)
        ranks.append((reach, rank))
        if rank[order[-1]] == n:
            break
        key = (rank << bits) | after(rank, reach)
        reach *= 2

    before = np.where(order > 0, data[order - 1].astype(np.int64), -1)
    border = np.flatnonzero(before[1:] != before[:-1]) + 1

    def equal(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (np.maximum(a, b) < n) & (values[np.minimum(a, n - 1)] == values[np.minimum(b, n - 1)])

    def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common prefix lengths, from the ranks of ever shorter prefixes."""
        length = np.zeros(len(a), np.int64)
        for reach, rank in reversed(ranks):
            length += reach * equal(rank, a + length, b + length)
        for _ in range(3):
            length += equal(data, a + length, b + length)
        return length

    at_border = common(order[border - 1], order[border])
    result = np.zeros(n, np.int64)
    for sampled, lengths in ((np.append(order[border], order[0]), np.append(at_border, 0)),
                             (np.append(order[border - 1], order[-1]), np.append(at_border, 0))):
        value, last = np.zeros(n, np.int64), np.zeros(n, np.int64)
        value[sampled], last[sampled] = lengths, sampled
        last = np.maximum.accumulate(last)
        np.maximum(result, value[last] - (np.arange(n) - last), out=result)
    return result


def repeated_windows(bodies: list[bytes]) -> list[np.ndarray]:
    """For each stretch, the places from which ``LENGTH`` bytes also start elsewhere in ``bodies``."""
    sizes = np.array([len(b) for b in bodies])
    data = np.frombuffer(b"\0".join([*bodies, b""]), np.uint8).astype(np.uint16) + 1
    ends = np.cumsum(sizes + 1)
    data[ends - 1] = 0
    left = np.repeat(ends - 1, sizes + 1) - np.arange(len(data))
    hit = (longest_matches(data, ends) >= LENGTH) & (left >= LENGTH)
    return [np.flatnonzero(part) for part in np.split(hit, ends[:-1])]


def _runs(places: np.ndarray) -> list[int]:
    """Sorted places as from, to, from, to ... with each end left out."""
    gaps = np.flatnonzero(np.diff(places) != 1)
    return np.stack([places[np.append(0, gaps + 1)], places[np.append(gaps, len(places) - 1)] + 1], 1).ravel().tolist()


def _anchored(texts: DataFrame) -> DataFrame:
    """The stretches of each text (``text_key``, ``text``).

    One that occurs several times in a text comes once, with ``times`` 2, and
    ``own`` has the windows of all its occurrences.
    """

    def run(batches):
        for batch in slices(batches, 1, 2_000_000):
            text, start, windows, anchor, body = stretches(*utf8(batch.column(1)))
            order = np.lexsort((start, body, anchor, text))
            text, start, windows, anchor, body = (c[order] for c in (text, start, windows, anchor, body))
            new = np.ones(len(order), bool)
            new[1:] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1]) | (body[1:] != body[:-1])
            first = np.flatnonzero(new)
            times = np.diff(np.append(first, len(order)))
            own: list = [None] * len(first)
            for i in np.flatnonzero(times > 1):
                members = np.s_[first[i]:first[i] + times[i]]
                own[i] = np.stack([start[members], start[members] + windows[members]], 1).ravel()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text[first])),
                 *(pa.array(c[first]) for c in (start, windows, anchor, body)),
                 pa.array(np.minimum(times, 2)), pa.array(own, pa.list_(pa.int64()))],
                names=["text_key", "start", "windows", "anchor", "body", "times", "own"])

    return texts.mapInArrow(run, "text_key long, start long, windows long, anchor long, body long, "
                                 "times long, own array<long>")


def _cut_out(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the ``wanted`` stretches, each with its anchor, body and blocks."""
    fields = ["start", "windows", "anchor", "body", "a", "b"]
    lists = wanted.groupBy("text_key").agg(F.collect_list(F.struct(*fields)).alias("wanted"))
    # All columns go along: the same shuffle of the texts then serves the removal as well.
    joined = texts.join(lists, "text_key").select("text", *(F.col(f"wanted.{f}").alias(f) for f in fields),
                                                  *(c for c in texts.columns if c != "text"))

    def run(batches):
        for batch in slices(batches, 0):
            for row in batch.to_pylist():
                data = row["text"].encode("utf-8", "surrogatepass")
                cut = [data[s:s + w + LENGTH - 1] for s, w in zip(row["start"], row["windows"])]
                yield pa.RecordBatch.from_pydict(
                    {f: pa.array(row[f], pa.int64()) for f in fields[2:]} | {"bytes": pa.array(cut, pa.binary())})

    return joined.mapInArrow(run, "anchor long, body long, a long, b long, bytes binary")


def _indexed(pieces: DataFrame) -> DataFrame:
    """Index stretches by anchor; ``repeated`` has the windows that occur elsewhere as from, to, ..."""
    ordered = pieces.select("anchor", "a", "b", "body", "bytes").repartition("anchor", "a", "b")
    ordered = ordered.sortWithinPartitions("anchor", "a", "b", "body")

    def index(tables: list[pa.Table]) -> pa.RecordBatch:
        anchor, body, data = [], [], []
        for table in tables:
            for x, y, z in zip(*(table.column(c).to_pylist() for c in ("anchor", "body", "bytes"))):
                # Copies of a text send their stretches once each.
                if not body or (x, y) != (anchor[-1], body[-1]):
                    anchor.append(x), body.append(y), data.append(z)
        found = [(x, y, _runs(places)) for x, y, places in zip(anchor, body, repeated_windows(data)) if len(places)]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.int64())))],
            names=["anchor", "body", "repeated"])

    def run(batches):
        held, size = [], 0
        for table in groups(batches, 3):
            # Blocks of one anchor share stretches, which must not meet themselves in an index.
            if held and (size + table.nbytes > INDEX_BYTES or table["anchor"][0] == held[-1]["anchor"][0]):
                yield index(held)
                held, size = [], 0
            held.append(table)
            size += table.nbytes
        if held:
            yield index(held)

    return ordered.mapInArrow(run, "anchor long, body long, repeated array<long>")


def repeated_spans(texts: DataFrame) -> DataFrame:
    """For each ``text_key`` of ``texts``, the windows of ``LENGTH`` bytes that also start elsewhere, as from, to, ..."""
    rows = stored(_anchored(texts.select("text_key", "text")), "stretches")
    anchors = (rows.groupBy("anchor").agg(F.sum("times").alias("n"), F.min("body").alias("low"), F.max("body").alias("high"))
               .filter("n > 1").select("anchor", F.expr("low = high").alias("alike")))
    shared = stored(rows.drop("own").join(anchors, "anchor"), "shared")
    bodies = (shared.filter("not alike").groupBy("anchor", "body")
              .agg(F.sum("times").alias("n"), F.min(F.struct("text_key", "start", "windows")).alias("at")))
    wanted = in_blocks(bodies.select("anchor", "body", "at.*"), "anchor", "body", BLOCK).drop("_blocks", "_own", "_other")
    found = _indexed(_cut_out(texts, wanted))
    whole = F.array(F.col("start"), F.col("start") + F.col("windows"))
    moved = F.transform("repeated", lambda place: place + F.col("start"))
    places = shared.select("text_key", "start", "windows", "anchor", "body", "alike").distinct()
    several = bodies.filter("n > 1").select("anchor", "body")
    return (places.filter("alike").select("text_key", whole.alias("spans"))
            .union(places.join(several, ["anchor", "body"]).select("text_key", whole))
            .union(places.join(found, ["anchor", "body"]).select("text_key", moved))
            .union(rows.filter("own is not null").select("text_key", "own").distinct())
            .groupBy("text_key").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of each text when every byte of a repeated string is taken out.

    Returns the key, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the remaining bytes; a cut may fall inside a character.  Strings
    are judged on the input: all occurrences go, the first included.  Null and
    short texts have nothing to remove.
    """
    rows = docs.select(F.col(key).alias(key), F.coalesce(text, F.lit("")).alias("text"))
    keyed = rows.select(key, F.xxhash64("text").alias("text_key"), "text")
    joined = (keyed.join(repeated_spans(keyed), "text_key", "left")
              .select(key, "text", "spans"))

    def run(batches):
        for batch in slices(batches, 1):
            sizes, removed, runs, kept = [], [], [], []
            for body, spans in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer(body.as_py().encode("utf-8", "surrogatepass"), np.uint8)
                gone = np.zeros(len(data) + 1, bool)
                if spans.is_valid:
                    bounds = spans.values.to_numpy().reshape(-1, 2)
                    depth = np.bincount(bounds[:, 0], minlength=len(data) + 1)
                    depth -= np.bincount(bounds[:, 1] + LENGTH - 1, minlength=len(data) + 1)
                    gone = np.cumsum(depth) > 0
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                runs.append(int(np.count_nonzero(gone[:-1] & ~gone[1:])))
                kept.append(data[~gone[:-1]].tobytes() if removed[-1] else data.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, runs)),
                 pa.array(kept, pa.binary())], names=[key, "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.mapInArrow(run, with_fields(
        joined.select(key).schema, "n_bytes long, n_removed long, n_spans long, kept binary"))


def removal_report(docs: DataFrame) -> DataFrame:
    """Counts of removed bytes and runs, and a digest of what is kept, for each document."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))
