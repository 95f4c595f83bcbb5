"""Documents whose five-word shingles overlap, by prefixes of single tokens and token pairs.

The tokens of a set are its shingles.  All sets order their tokens alike: those
that occur once come first, then rare ones, then frequent ones.  Two similar
sets miss few of each other's tokens, so

* if they share a rare token, the first they share is near the front of both:
  the rare tokens of a short prefix are indexed one by one;
* else they share frequent tokens only.  In a prefix of about half a set two of
  these must follow each other in both sets: neighbouring frequent tokens are
  indexed as pairs, which fewer texts have in common than single tokens.

The prefixes are long enough to lose no link.  Sets with an index entry in common
may still be far apart, and chains of such sets would join much of a large corpus.
So their sketches are compared first: the parities of a set's tokens in numbered
slots.  A slot whose parities differ holds a token that only one of two sets has, so
the number of these slots is a lower bound for all such tokens, and sets that differ
in too many are no link.  The others are tied into candidate groups, and within a
group the full sets are compared.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from vigil.llm import shingles
from vigil.llm.batches import slices, with_fields
from vigil.llm.blocks import in_blocks
from vigil.llm.components import connected_components
from vigil.llm.confirm import class_of, similar_classes, spread, tied
from vigil.llm.stored import stored

SIMILAR = 80                       # least similarity in per cent
# Texts that may hold a rare token; more once the frequent ones would fill a filter.
RARE = 32
# Bits of a filter: the filter of repeated tokens has four for each, within these limits.
# Tokens that share a bit count as one, which costs time in a very large corpus, but no
# link: all sets still agree on the order.
FILTER_BITS, MOST_BITS = 1 << 26, 1 << 29
SKETCH_BLOCK = 4_000               # sketches compared with each other in one task


@dataclass
class Frequencies:
    """Which tokens occur more than once, and which are frequent, as bits."""
    repeated: np.ndarray
    frequent: np.ndarray

    def level(self, tokens: np.ndarray) -> np.ndarray:
        """0 for tokens that occur once, 1 for rare and 2 for frequent ones."""
        def found(bits: np.ndarray) -> np.ndarray:
            place = tokens & np.uint64(8 * len(bits) - 1)
            byte, bit = (place >> np.uint64(3)).astype(np.int64), (place & np.uint64(7)).astype(np.uint8)
            return (bits[byte] >> bit) & 1

        return found(self.repeated) + found(self.frequent)


def filter_size(repeated: int) -> int:
    """The number of bits, a power of two, for a filter of so many tokens."""
    return min(max(FILTER_BITS, 1 << (4 * repeated - 1).bit_length()), MOST_BITS)


def _filter(slots: DataFrame, size: int = FILTER_BITS) -> np.ndarray:
    """The bits of a table of ``slot`` numbers."""
    bit = F.col("slot").bitwiseAND(F.lit(size - 1)).cast("long")
    # The functions number bits from one on, in pieces of 32,768.
    rows = (slots.groupBy(F.bitmap_bucket_number(bit + 1).alias("piece"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit + 1)).alias("bits")))
    bits = np.zeros((size >> 15, 4096), np.uint8)
    for row in rows.toLocalIterator():
        bits[row["piece"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def frequencies(docs: DataFrame) -> Frequencies:
    """Count the tokens of all texts by 32 bits of their hash."""
    def run(batches):
        for batch in slices(batches, 0):
            found = [shingles.shingle_set(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).astype(np.uint32).view(np.int32))],
                                             names=["slot"])

    counts = stored(docs.select("text").mapInArrow(run, "slot int").groupBy("slot").agg(F.count("*").alias("n"))
                    .filter("n > 1"), "tokens")
    doublings = {r["size"]: r["count"] for r in
                 counts.groupBy(F.floor(F.log2("n")).cast("int").alias("size")).count().collect()}
    rare = RARE
    while sum(n for size, n in doublings.items() if 2**size >= rare) > FILTER_BITS // 16:
        rare *= 2
    return Frequencies(_filter(counts, filter_size(sum(doublings.values()))), _filter(counts.filter(F.col("n") >= rare)))


def index_entries(tokens: np.ndarray, level: np.ndarray, similar: int = SIMILAR) -> np.ndarray:
    """The index entries of a sorted set: rare tokens of its prefix and pairs of frequent ones."""
    order = np.argsort(level, kind="stable")
    tokens, level = tokens[order], level[order]
    missed = (100 - similar) * len(tokens) // 100           # tokens a similar set may lack
    single = tokens[:missed + 1][level[:missed + 1] == 1]
    differ = (100 - similar) * len(tokens) // similar       # tokens only one of the two sets has
    frequent = tokens[:2 * differ + 2][level[:2 * differ + 2] == 2]
    pairs = shingles.mix(frequent[:-1] * np.uint64(3) + shingles.mix(frequent[1:]))
    return np.concatenate([single, pairs])


def sketch(tokens: np.ndarray) -> bytes:
    """Whether an odd number of a set's tokens falls into each slot, as bits; there are over two slots for each token."""
    slots = max(256, 1 << (2 * len(tokens)).bit_length())
    return np.packbits(np.bincount((tokens & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1 == 1).tobytes()


def indexed(docs: DataFrame, known: Frequencies, similar: int = SIMILAR) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``class``, index ``entries`` and, if there are any, ``sketch`` of each text."""
    picked = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")

    def run(batches):
        for batch in slices(batches, 2):
            sets = [shingles.shingle_set(t) for t in batch.column(2).to_pylist()]
            sizes = [len(s) for s in sets]
            levels = np.split(known.level(np.concatenate(sets)), np.cumsum(sizes)[:-1])
            entries = [index_entries(s, of, similar).view(np.int64) for s, of in zip(sets, levels)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                 pa.array([class_of(s) for s in sets], pa.binary()), pa.array(entries, pa.list_(pa.int64())),
                 pa.array([sketch(s) if len(of) else None for s, of in zip(sets, entries)], pa.binary())],
                names=["doc_id", "text_key", "n_shingles", "class", "entries", "sketch"])

    return picked.mapInArrow(run, with_fields(picked.select("doc_id", "text_key").schema,
                                              "n_shingles long, class binary, entries array<long>, sketch binary"))


def _tie_by_sketches(table: pa.Table, similar: int) -> list[tuple[int, int]]:
    """Tie the sets whose sketches don't rule out a link."""
    payload = table.column("payload").combine_chunks()
    sizes = payload.field("n_shingles").to_numpy()
    sketches = [np.frombuffer(s, np.uint64) for s in payload.field("sketch").to_pylist()]
    lengths, ties = np.array([len(s) for s in sketches]), []
    for length in np.unique(lengths):
        # Similar sets have sketches of one length, or one is twice as long and is folded.
        members = np.flatnonzero((lengths == length) | (lengths == 2 * length))
        bits = np.array([np.bitwise_xor.reduce(sketches[m].reshape(-1, length)) for m in members])
        size = sizes[members]

        def near(i: int, rest: np.ndarray) -> np.ndarray:
            differ = np.maximum(np.bitwise_count(bits[rest] ^ bits[i]).sum(axis=1, dtype=np.int64), abs(size[rest] - size[i]))
            return (100 + similar) * differ <= (100 - similar) * (size[rest] + size[i])

        ties.extend((members[i], members[other]) for i, other in spread(len(members), near))
    return ties


def candidate_links(classes: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """Links ``x``, ``y`` that tie all classes which share an index entry and may be similar by their sketches."""
    entries = classes.select("class", F.explode("entries").alias("entry")).repartition("entry").distinct()
    # Similar sets share many entries; those with the same classes are looked at once.
    names = [F.bit_xor(F.xxhash64(F.lit(i), "class")).alias(f"name{i}") for i in range(2)]
    chosen = (entries.groupBy("entry").agg(F.count("*").alias("n"), *names).filter("n > 1")
              .groupBy("n", "name0", "name1").agg(F.min("entry").alias("entry")).select("entry"))
    members = stored(entries.join(chosen, "entry"), "members")
    sketches = (classes.join(members.select("class").distinct(), "class", "left_semi")
                .select("class", F.struct("n_shingles", "sketch").alias("payload")).dropDuplicates(["class"]))
    work = in_blocks(members, "entry", "class", SKETCH_BLOCK).join(sketches, "class")
    return tied(work, "entry", "payload", lambda table: _tie_by_sketches(table, similar))


def linked_documents(docs: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Two texts are linked when the shingles they share are at least ``similar``
    per cent of all shingles of both.  ``component_id`` is the smallest
    ``doc_id`` reachable over links.  Texts without words are linked with
    nothing; texts with one to four words have one shingle.  Rows with a null
    ``doc_id`` take part, and get a null id only where no linked row has one.
    Other columns don't matter.
    """
    rows = stored(indexed(docs, frequencies(docs), similar), "entries")
    classes = rows.filter(F.col("class").isNotNull())
    candidates = connected_components(candidate_links(classes, similar))
    linked = connected_components(similar_classes(docs, classes, candidates, similar))

    least = classes.groupBy("class").agg(F.min("doc_id").alias("least"))
    placed = least.join(linked.withColumnRenamed("node", "class"), "class")
    of_group = placed.groupBy("root").agg(F.min("least").alias("of_group"))
    of_class = (least.join(placed.join(of_group, "root").select("class", "of_group"), "class", "left")
                .select("class", F.coalesce("of_group", "least").alias("component")))
    return (rows.select("doc_id", "n_shingles", "class").join(of_class, "class", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component")).alias("component_id")))
