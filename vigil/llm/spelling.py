"""Groups spelling variants: words that differ by one letter, under the most common form.

Near words are found by composing automata.  An acceptor of the vocabulary is
composed with a transducer that makes exactly one edit and with the acceptor
again; the paths of the composition are the pairs of near words.

The composition is cut where it has read half a word.  Two near words have the
same first half or the same second half, so each half is an initial state of
its own: the rests of the words that share it form a small minimised acceptor,
and all edits lie in these rests.  Halves with very many words are dealt to
blocks, and every two blocks meet.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from vigil.llm.batches import slices
from vigil.llm.blocks import in_blocks
from vigil.llm.stored import stored

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LETTERS, OCCURRENCES = 5, 3        # least length and number of a word
MORE_COMMON = 2                    # how many times as common a word's usual form is, at least
BLOCK = 50_000


def runs_of(text: str | None) -> list[str]:
    """The runs of letters of a text, A-Z lower-cased."""
    return RUN.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")) if text else []


def vocabulary(docs: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES) -> DataFrame:
    """``word`` and ``n``, its number in all texts, of words that are long and common enough."""
    def run(batches):
        for batch in slices(batches, 0):
            counts = Counter()
            for text in batch.column(0).to_pylist():
                counts.update(runs_of(text))
            words = [w for w in counts if len(w) >= letters]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())],
                                             names=["word", "n"])

    return (docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= occurrences))


class Acceptor:
    """The smallest automaton that accepts the given words, which are sorted and distinct."""

    def __init__(self, words: list[str]):
        self.final: list[bool] = []
        self.arcs: list[dict[str, int]] = []
        known: dict[tuple, int] = {}

        def close(final: bool, arcs: dict[str, int]) -> int:
            state = known.setdefault((final, *arcs.items()), len(self.final))
            if state == len(self.final):
                self.final.append(final)
                self.arcs.append(arcs)
            return state

        # The states along the last word are open: later words may still add arcs to them.
        path, last = [[False, {}]], ""
        for word in words:
            same = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            while len(path) > same + 1:
                state = close(*path.pop())
                path[-1][1][last[len(path) - 1]] = state
            path.extend([False, {}] for _ in word[same:])
            path[-1][0], last = True, word
        while len(path) > 1:
            state = close(*path.pop())
            path[-1][1][last[len(path) - 1]] = state
        self.initial = close(*path.pop())


def one_edit_apart(acceptor: Acceptor):
    """All pairs of accepted words of which one edit makes the second from the first, each once.

    The edit replaces or deletes a letter.  Of equal letters in a row the last counts as deleted.
    """
    final, arcs = acceptor.final, acceptor.arcs
    found: dict[tuple, list[str]] = {}

    def copied(one: int, two: int, but: str = "") -> list[str]:
        """The endings that both states accept and that don't begin with ``but``."""
        if (one, two, but) not in found:
            endings, todo = [], [(one, two, "")]
            while todo:
                a, b, path = todo.pop()
                if final[a] and final[b]:
                    endings.append(path)
                todo.extend((arcs[a][c], arcs[b][c], path + c) for c in arcs[a].keys() & arcs[b].keys()
                            if path or c != but)
            found[one, two, but] = endings
        return found[one, two, but]

    todo = [(acceptor.initial, "")]
    while todo:
        state, path = todo.pop()
        for letter, after in arcs[state].items():
            todo.append((after, path + letter))
            for ending in copied(after, state, letter):
                yield path + letter + ending, path + ending
        for (one, after_one), (two, after_two) in combinations(arcs[state].items(), 2):
            for ending in copied(after_one, after_two):
                yield path + one + ending, path + two + ending


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words that one letter tells apart, both ways."""
    # Words of a length share halves with words of that length and of one letter more.
    size = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    half = F.floor(F.col("size") / 2).cast("int")
    first = F.concat(F.lit("first "), "size", F.lit(":"), F.expr("left(word, size div 2)"))
    second = F.concat(F.lit("second "), "size", F.lit(":"), F.right("word", F.col("size") - half))
    halves = (words.filter(F.length("word") > 0).select("word", "n", size)
              .select("word", "n", F.explode(F.array(first, second)).alias("half")))
    shared = halves.groupBy("half").agg(F.count("*").alias("_n")).filter("_n > 1").select("half")
    placed = in_blocks(halves.join(shared, "half", "left_semi"), "half", "word", BLOCK).select("half", "a", "b", "word", "n")

    def run(batches):
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        pairs = []
        for (half, _, _), members in groupby(rows, key=itemgetter(0, 1, 2)):
            kind, part = half.split(":", 1)
            size, counts = int(kind.split()[1]), {row[3]: row[4] for row in members}
            front, back = (part, "") if kind.startswith("first") else ("", part)
            rests = sorted(w[len(front):len(w) - len(back)] for w in counts)
            for one, two in one_edit_apart(Acceptor(rests)):
                if len(two) + len(part) == size:
                    one, two = front + one + back, front + two + back
                    pairs += (one, two, counts[two]), (two, one, counts[one])
            if len(pairs) > 50_000:
                yield table(pairs)
                pairs = []
        yield table(pairs)

    def table(pairs: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(("word", "near", "near_n"), p)) for p in pairs], schema=pa.schema(
            [("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())]))

    return (placed.repartition("half", "a", "b").sortWithinPartitions("half", "a", "b")
            .mapInArrow(run, "word string, near string, near_n long").distinct())


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last form that following ``form`` from word to word leads to."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        # Each round doubles the steps taken; a form is twice as common as its word, so few are needed.
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")


def variants(docs: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES,
             more_common: float = MORE_COMMON) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every common word of the texts.

    A word is a run of letters (A-Z, a-z and U+00C0 to U+00FF; A-Z count as
    a-z) with at least ``letters`` of them that occurs ``occurrences`` times.
    ``form`` is the most common of the words one letter away, the first in
    code point order on ties, if it is ``more_common`` times as common; else
    null.  ``root`` follows forms to the end.  Null and empty texts have no
    words, and repeated rows count each time; other columns don't matter.
    """
    words = stored(vocabulary(docs, letters, occurrences), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.order") >= more_common * F.col("n")
    judged = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.order")).alias("form_n")), "judged")
    return (judged.join(_roots(judged.filter(F.col("form").isNotNull())), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
