"""Spelling variants, the shingle join and ranked search against brute force.

All texts are made up for the tests.
"""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from vigil.llm import jaccard_join, search, shingles, spelling

ODD = [None, "", " \n\t", "word", "a b c", "é" * 300, "tick " * 4000, "x" * 30000, "x" * 30000, "x" * 30000, "12 ² ?!"]


def prose(rng, words, stems=("ka", "lo", "mi", "né", "ru", "Sta", "ve")):
    return " ".join("".join(rng.choice(stems) for _ in range(rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts):
    """Rows with columns that the operators use inside, in an order of their own."""
    rows = [("old", t, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "n string, text string, doc_id long").selectExpr("*", "'x' score", "1 word", "2 class")


def one_letter_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def test_composition_finds_each_near_pair_once():
    rng = random.Random(3)
    for letters in ("ab", "abcdef"):
        words = sorted({"".join(rng.choice(letters) for _ in range(rng.randint(0, 6))) for _ in range(150)})
        found = [frozenset(p) for p in spelling.one_edit_apart(spelling.Acceptor(words))]
        assert sorted(map(sorted, found)) == sorted([a, b] for a, b in combinations(words, 2) if one_letter_apart(a, b))
    assert list(spelling.one_edit_apart(spelling.Acceptor([]))) == []


@pytest.mark.parametrize("block", [50_000, 7])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(1)
    texts = [prose(rng, 60) for _ in range(60)] + ODD + ["chaines " * 3 + "chaine " * 6 + "chain " * 13]
    counts = Counter(w for t in texts for w in spelling.runs_of(t) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    found = {tuple(r) for r in spelling.variants(documents(spark, texts)).collect()}
    assert found == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(f and form[f] for f in form.values()) and "x" * 30000 in counts


def test_no_texts_have_no_variants(spark):
    assert spelling.variants(documents(spark, ["a"]).limit(0)).count() == 0
    assert spelling.variants(documents(spark, ODD[:6])).count() == 0


def corpus_with_copies(rng):
    passages = [prose(rng, 40) for _ in range(3)]
    texts = [prose(rng, 90) for _ in range(30)] + ODD
    for base in range(4):
        for _ in range(40 if base == 0 else 5):
            words = texts[base].split()
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    # Texts made of shared passages have few tokens of their own.
    texts += [" ".join(rng.sample(passages, 3)) + " " + prose(rng, rng.randint(0, 8)) for _ in range(40)]
    return texts + texts[-3:]


@pytest.mark.parametrize("rare", [32, 3])
def test_linked_documents_equal_brute_force(spark, monkeypatch, rare):
    monkeypatch.setattr(jaccard_join, "RARE", rare)
    texts = corpus_with_copies(random.Random(5))
    sets = [set(shingles.shingle_set(t).tolist()) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(texts)), 2):
        common = len(sets[i] & sets[j])
        if common and 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
            low, high = sorted((find(i), find(j)))
            root[high] = low
    found = {tuple(r) for r in jaccard_join.linked_documents(documents(spark, texts)).collect()}
    assert found == {(i, len(s), find(i)) for i, s in enumerate(sets)}
    assert len(set(map(find, root))) < len(texts) - 60


def test_similar_sets_share_an_index_entry():
    rng = np.random.default_rng(2)
    for _ in range(400):
        size = int(rng.integers(2, 120))
        common = rng.choice(10**6, size, replace=False).astype(np.uint64)
        extra = int(rng.integers(0, size // 4 + 1))
        more = rng.choice(np.arange(10**6, 2 * 10**6), extra, replace=False).astype(np.uint64)
        split = int(rng.integers(0, extra + 1))
        one, two = np.sort(np.append(common, more[:split])), np.sort(np.append(common, more[split:]))
        if len(one) == len(two) == size:
            continue
        # Any share of the common tokens may be frequent; the others may look as if they occurred once.
        frequent = rng.random() * 1.2

        def level(tokens):
            drawn = (shingles.mix(tokens) >> np.uint64(40)).astype(float) / 2**24
            return np.where(drawn < frequent, 2, np.where(tokens < 10**6, 1, 0))

        assert set(jaccard_join.index_entries(one, level(one))) & set(jaccard_join.index_entries(two, level(two)))


def test_texts_that_only_share_a_passage_are_no_candidates(spark):
    """A chain of texts, each with a passage of the one before, must not grow into one candidate group."""
    rng = random.Random(8)
    parts = [prose(rng, 60) for _ in range(41)]
    texts = [f"{a} {b}" for a, b in zip(parts, parts[1:])]
    near = texts[7].rsplit(" ", 3)[0]
    docs = documents(spark, [*texts, near])
    rows = jaccard_join.indexed(docs, jaccard_join.frequencies(docs)).cache()
    shared = rows.selectExpr("explode(entries) entry").groupBy("entry").count().filter("count > 1").count()
    assert shared > 40
    name = {bytes(r["class"]): r["doc_id"] for r in rows.collect()}
    links = jaccard_join.candidate_links(rows.filter("class is not null")).collect()
    assert {frozenset((name[bytes(r.x)], name[bytes(r.y)])) for r in links} == {frozenset((7, 40))}


def test_filter_grows_with_the_repeated_tokens():
    assert [jaccard_join.filter_size(n) for n in (0, 10**7, 10**8, 10**9)] == [1 << 26, 1 << 26, 1 << 29, 1 << 29]


def test_join_of_no_and_odd_rows(spark):
    assert jaccard_join.linked_documents(documents(spark, ["a"]).limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e f"), (7, "a b c d e f"), (7, "other words"), (None, None)], "doc_id long, text string")
    found = jaccard_join.linked_documents(rows).collect()
    assert sorted(map(str, (r["component_id"] for r in found))) == ["7", "7", "7", "None"]


def ranked(texts, queries, most):
    counts = [Counter(search.terms_of(t)) for t in texts]
    holding = Counter(t for c in counts for t in c)
    n, total = sum(map(bool, counts)), sum(map(Counter.total, counts))
    for item, query in enumerate(queries):
        scores = []
        for doc, held in enumerate(counts):
            length = 50 + 50 * held.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * (10**9 * held[t] // (1000 * held[t] + 20 * length)) for t in set(search.terms_of(query)) if held[t])
            scores.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:most], 1):
            yield item, rank, doc, -score


@pytest.mark.parametrize("cuts, shard", [(256, 200_000), (1, 30), (5, 200_000)])
def test_search_equals_scoring_every_document(spark, monkeypatch, cuts, shard):
    monkeypatch.setattr(search, "CUTS", cuts)
    monkeypatch.setattr(search, "SHARD_DOCS", shard)
    rng = random.Random(7)
    texts = [prose(rng, rng.randint(1, 80)) for _ in range(120)] + ODD
    texts += texts[:10] * 4                                  # equal scores
    queries = [prose(rng, 12) for _ in range(8)] + [texts[0], None, "", "unknownterm", "x" * 30000]
    items = spark.createDataFrame([("old", i, q) for i, q in enumerate(queries)], "rank string, item_id long, text string")
    found = [tuple(r) for r in search.search(documents(spark, texts), items, 15).collect()]
    assert sorted(found) == list(ranked(texts, queries, 15))


def test_search_without_documents_or_queries(spark):
    docs, items = documents(spark, ["one two"]), spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
    assert search.search(docs, items.limit(0)).count() == 0


def test_queries_beyond_one_block(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BLOCK", 2)
    docs = documents(spark, ["one two", "two three", "four"])
    items = spark.createDataFrame([(i, t) for i, t in enumerate(["one", "two", "three", "four", "four"])], "item_id int, text string")
    found = search.search(docs, items).groupBy("item_id").count().collect()
    assert {r["item_id"]: r["count"] for r in found} == {0: 1, 1: 2, 2: 1, 3: 1, 4: 1}
