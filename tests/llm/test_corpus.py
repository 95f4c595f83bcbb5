"""Corpus operators against brute-force versions, round trips and held-out accuracy.

All texts are made up for the tests.
"""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vigil.llm import (bpe, confirm, langid, mixing, near_duplicates, quality, queries, repeats, sharding, shingles, site_lines,
                       toxicity, trees, vantage)

ODD = [None, "", " \n\t", "word", "a b c", "é" * 300, "tick " * 4000, "x" * 30000, "two words\ntwo words\n"]


def prose(seed: int, words: int, stems=("ka", "lo", "mi", "ne", "ru", "sta", "ve")) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(stems) for _ in range(rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts, **more):
    rows = [(None if i == 3 else i, t, *(v[i % len(v)] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + "".join(f", {c} string" for c in more))


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def edited(text: str, seed: int, changes: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_token_ids_match_the_tokenizers_library(spark):
    library = Tokenizer.from_file(queries.tokenizer_file())
    texts = ODD + [prose(1, 500), "I'll <|endoftext|> be 12³ ok  \x1c…", "日本語 テキスト 🎉🎉", "a\u088fb \U0001e6c0語 1\U00011de0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("token_ids", F.lit("old"))
    encoded = bpe.encode(docs, queries.tokenizer_file())
    found = by_id(bpe.decode(encoded, queries.tokenizer_file()))
    digests = by_id(bpe.round_trip_digests(docs, queries.tokenizer_file()))
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["token_ids"] == ids and found[i]["decoded"] == (text or "")
        assert digests[i]["n_tokens"] == len(ids)
        assert digests[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert digests[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_language_of_words_and_texts(spark):
    stems = {"one": ("the", "ing", "ton"), "two": ("für", "sch", "ung"), "three": ("ción", "los", "ado")}
    model = langid.fit([(prose(i, 60, s), name) for i in range(40) for name, s in stems.items()], chains=600)
    switched = prose(900, 10, stems["one"]) + " " + prose(901, 10, stems["two"])
    words = langid.Tagger(model).tag([switched, "² 12", None])
    names = [model.languages[i] for i in words[0].argmax(axis=1)]
    assert names == ["one"] * 10 + ["two"] * 10 and not len(words[1]) and not len(words[2])
    marked, plain = langid.Tagger(model).tag(["für² m²", "für m"])
    assert np.allclose(marked, plain) and len(marked) == 2
    docs = documents(spark, [prose(i, 30, s) for i in range(500, 520) for s in stems.values()] + [None, "12"])
    found = langid.detect(docs.withColumn("score", F.lit("old")), model).collect()
    assert [r["lang_pred"] for r in found] == list(stems) * 20 + ["und"] * 2
    assert all(0 <= r["score"] <= 1 for r in found)
    assert langid.detect(docs, langid.fit([])).filter("lang_pred <> 'und'").count() == 0


def test_toxicity_on_unseen_texts(spark):
    insults = ["grumblewort", "snarkfish", "blightface"]          # made-up insults

    def text(seed, toxic):
        words, rng = prose(seed, 80).split(), random.Random(seed)
        for _ in range(4 if toxic else 0):
            words.insert(rng.randrange(80), rng.choice(insults))
        return " ".join(words)

    unlabelled = [text(i, i % 8 == 0) for i in range(800)]
    model = toxicity.fit([text(i, True) for i in range(1000, 1200)], unlabelled, prior=1 / 8)
    docs = documents(spark, [text(i, i % 2 == 0) for i in range(5000, 5200)] + ODD)
    found = [r["predicted"] for r in toxicity.score(docs, model).collect()]
    assert np.mean([p == (i % 2 == 0) for i, p in enumerate(found[:200])]) > 0.97
    assert not any(found[200:])
    assert toxicity.score(docs, toxicity.fit([], [], 0.1)).filter("predicted = 1").count() == 0


def test_visible_lines_of_a_page(spark):
    html = ("<!DOCTYPE html><title>Top</title><style>p{margin:0}</style><SCRIPT>var t='</p>';</SCRIPT><!-- note -->"
            "<ul><li><a href='/x'>One</a></li><li>Two</li></ul><p> A <b>bold</b> word<br>end")
    rows = spark.createDataFrame([(html,), (None,), ("",), ("plain",)], "html string")
    found = [r[0] for r in rows.select(site_lines.html_lines(F.col("html"))).collect()]
    assert found == ["Top\nOne\nTwo\nA bold word\nend", None, "", "plain"]


def test_lines_repeated_on_a_site_are_dropped(spark):
    pages = [(i, "busy", f"menu\n\nstory {i} a\nstory {i} b") for i in range(20)]
    pages += [(100 + i, "busy", "copied page\nof one text") for i in range(50)]
    pages += [(200, "small", "menu\nown"), (201, None, "menu"), (202, "busy", None), (203, "busy", ""), (204, "busy", "menu")]
    df = spark.createDataFrame(pages, "doc_id long, site string, text string").withColumn("n_dropped", F.lit("old"))
    found = by_id(site_lines.drop_site_lines(df, F.col("site")))
    assert found[3]["text"] == "\nstory 3 a\nstory 3 b" and found[3]["n_dropped"] == 1
    assert found[100]["text"] == "copied page\nof one text"
    assert [found[i]["text"] for i in (200, 201, 202, 203, 204)] == ["menu\nown", "menu", None, "", ""]
    assert len(found) == len(pages)
    assert site_lines.drop_site_lines(df.limit(0), F.col("site")).count() == 0


def test_site_lines_go_on_hosts_of_any_size(spark):
    rows, clean = [], {}
    for size in (2, 3, 15, 300):
        for i in range(size):
            own = f"story {size} {i} a\nstory {size} {i} b" + ("\nSee you soon." if size == 300 and i < 9 else "")
            clean[len(rows)] = own
            # The menu is on all pages, the notice on two of 3 or of each 15.
            notice = "\nnotice" if i % 15 < 2 and size > 2 else ""
            rows.append((len(rows), f"host{size}", f"menu\n{own}{notice}"))
    df = spark.createDataFrame(rows, "doc_id long, site string, text string")
    found = by_id(site_lines.drop_site_lines(df, F.col("site")))
    assert {i: r["text"] for i, r in found.items()} == clean


@pytest.mark.parametrize("shard_vectors, block_queries", [(100_000, 100_000), (300, 7)])
def test_nearest_vectors_equal_a_full_scan(spark, shard_vectors, block_queries):
    rng = np.random.default_rng(1)
    points = np.round(rng.normal(size=(1500, 4)), 1)
    points[200:900] = points[200]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(2000, None), (2001, [0.0] * 4), (2002, [float("nan"), 1.0, 1.0, 1.0]), (2003, [None, 1.0, 1.0, 1.0]), (None, [1.0] * 4)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vantage.nearest_neighbours(df, F.col("vec_id") % 50 == 0, shard_vectors=shard_vectors,
                                       block_queries=block_queries).orderBy("query_id", "rank").collect()
    for q in range(0, 1500, 50):
        away = np.sqrt(np.square(points - points[q]).sum(axis=1))
        away[q] = np.inf
        assert [r["vec_id"] for r in found if r["query_id"] == q] == np.lexsort((np.arange(1500), away))[:10].tolist()


def test_relaxed_pruning_keeps_most_neighbours():
    rng = np.random.default_rng(2)
    points, ids = rng.normal(size=(4000, 16)), np.arange(4000)
    tree = vantage.Tree(ids, points)
    exact, near = tree.nearest(ids[:100], points[:100], 10)[1], tree.nearest(ids[:100], points[:100], 10, queries.PRUNING)[1]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(exact, near)]) >= 0.9


def test_run_length_index_finds_every_repeat(monkeypatch):
    rng = random.Random(5)
    for _ in range(150):
        n = rng.choice([3, 5, 8])
        monkeypatch.setattr(repeats, "LENGTH", n)
        base = bytes(rng.choice(b"ab\0") for _ in range(40))
        bodies = list(dict.fromkeys(base[a:a + rng.randint(1, 25)] for a in (rng.randrange(30) for _ in range(8))))
        windows = [b[i:i + n] for b in bodies for i in range(len(b) - n + 1)]
        assert [p.tolist() for p in repeats.repeated_windows(bodies)] == [
            [i for i in range(len(b) - n + 1) if windows.count(b[i:i + n]) > 1] for b in bodies]


@pytest.mark.parametrize("block", [repeats.BLOCK, 5])
def test_repeated_strings_are_cut_out(spark, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK", block)
    passage = prose(7, 90)
    texts = ODD + [prose(i, 60) + passage[i:] + prose(-i, 60) for i in range(12)] + [edited(passage, i, 1) for i in range(12)]
    texts += [prose(50, 100)] * 2 + ["é" * 101 + "q"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(repeats.remove_repeats(docs))
    data = [(t or "").encode() for t in texts]
    counts = {}
    for body in data:
        for i in range(len(body) - 199):
            counts[body[i:i + 200]] = counts.get(body[i:i + 200], 0) + 1
    for i, body in enumerate(data):
        gone = np.zeros(len(body), bool)
        for at in range(len(body) - 199):
            if counts[body[at:at + 200]] > 1:
                gone[at:at + 200] = True
        assert found[i]["kept"] == np.frombuffer(body, np.uint8)[~gone].tobytes()
        assert found[i]["n_removed"] == gone.sum()
        assert found[i]["n_spans"] == (np.diff(np.append(0, gone.astype(int))) == 1).sum()


def test_document_counts():
    text = "a b c d e f g h i\na b c d e f g h j\n\na b c d e f g h i"
    assert quality.statistics(text)[0] == [27, 27, 0, 1, 26]
    assert quality.statistics("50% é é #1")[0] == [3, 8, 2, 0, 0]
    assert quality.statistics(None)[0] == [0] * 5


def test_trees_obey_the_allowed_direction():
    rng = np.random.default_rng(3)
    rows = rng.uniform(size=(3000, 3))
    labels = (rows[:, 0] + 0.3 * np.sin(20 * rows[:, 1]) + 0.2 * rng.normal(size=3000) > 0.5).astype(float)
    model = trees.fit(rows[:2000], labels[:2000], {0: 1, 1: -1})
    assert np.mean((model.probability(rows[2000:]) > 0.5) == labels[2000:]) > 0.75
    for feature, way in ((0, 1), (1, -1)):
        grid = np.repeat(rows[:50], 40, axis=0)
        grid[:, feature] = np.tile(np.linspace(0, 1, 40), 50)
        assert (way * np.diff(model.probability(grid).reshape(50, 40), axis=1) >= -1e-12).all()
    assert trees.fit(rows[:0], labels[:0]).probability(rows[:2]).tolist() == [0.5, 0.5]


def test_quality_rules_keep_clean_documents(spark):
    clean = [prose(i, 120) + "." for i in range(150)]
    junk = [" ".join(w + "###" for w in prose(i, 120).split()) for i in range(500, 550)]
    docs = documents(spark, clean + junk + ODD, score=["x"])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(200)], "doc_id long, quality int")
    model = quality.fit_model(docs, labels)
    found = by_id(quality.judge(docs, model))
    assert all(found[i]["kept"] == (i < 150) for i in range(200) if i != 3)
    assert not any(found[200 + i]["kept"] for i in range(len(ODD)))
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns and kept.count() == 150


def test_mix_meets_capped_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", "c", "d", None]), "w " * rng.randint(0, 60)) for i in range(3000)]
    rows += [(9000, "tiny", "one two"), (9001, "void", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mixing.mix_report(docs).collect()
    sizes, taken, target = {}, {}, {}
    for r in found:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]] = r["target"]
        assert r["taken"] <= 2 * r["size"]
    order = sorted((s for s in sizes if s), key=str) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    want, free, left = {}, set(order), 1.5 * sum(sizes.values())
    while over := [s for s in free if left * weight[s] / sum(weight[f] for f in free) > 2 * sizes[s]]:
        for s in over:
            want[s] = 2 * sizes[s]
            free.remove(s)
        left = 1.5 * sum(sizes.values()) - sum(want.values())
    want |= {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 1 for s in order)
    assert sorted(found) == sorted(mixing.mix_report(docs.repartition(7)).collect())
    assert mixing.mix(docs).count() == sum(r["times"] for r in found)


def test_mix_of_few_and_repeated_rows(spark):
    rows = [(1, "a", "w " * 900), (2, "a", "w " * 300), (3, "a", "w " * 290), (4, "a", "w " * 100), (None, "a", ""),
            (5, "b", "w " * 50), (5, "b", "w " * 50), (None, None, "one"), (None, None, "one"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("times", F.lit("old"))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() > len(rows) - 3
    taken = {r["source"]: r["t"] for r in mixing.mix_report(docs).groupBy("source").agg(F.sum("taken").alias("t")).collect()}
    target = {r["source"]: r["target"] for r in mixing.mix_report(docs).collect()}
    assert all(abs(taken[s] - target[s]) <= 150 for s in taken)
    assert mixing.mix(docs.limit(0)).count() == 0


@pytest.mark.parametrize("blocks", [None, 4])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(near_duplicates, "BUCKET_BLOCK", blocks)
        monkeypatch.setattr(confirm, "GROUP_BLOCK", blocks)
    texts = ODD + ["Same Words here", "same words HERE"]
    for group in range(6):
        base = prose(group, 150)
        texts += [base] * 3 + [edited(base, i, i % 9) for i in range(12)]
    docs = documents(spark, texts, kept=["x"])
    sets, parent = [shingles.shingle_set(t) for t in texts], list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in range(len(texts)):
        for j in range(i):
            common = len(np.intersect1d(sets[i], sets[j]))
            if common and 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    found = by_id(near_duplicates.near_duplicates(docs))
    for i in range(len(texts)):
        if i != 3:
            assert (found[i]["component_id"], found[i]["n_shingles"]) == (root(i), len(sets[i]))
    one = near_duplicates.keep_one_of_each(docs.union(docs.filter("doc_id = 11")))
    assert one.columns == docs.columns and one.count() == len({root(i) for i in range(len(texts))})


def test_one_near_duplicate_stays_when_ids_are_missing_or_equal(spark):
    rows = [(i, edited(prose(group, 150), change, 2)) for group, i in ((1, None), (2, 7)) for change in range(4)]
    rows += [(None, ""), (None, prose(3, 150))]
    docs = spark.createDataFrame(rows + rows, "doc_id long, text string")
    kept = near_duplicates.keep_one_of_each(docs).collect()
    assert sorted(str(r["doc_id"]) for r in kept) == ["7", "None", "None", "None"]
    assert {r["text"] for r in kept} >= {"", prose(3, 150)}


def test_shards_are_even_and_repeatable(spark):
    docs = documents(spark, [prose(i, i % 50) for i in range(500)] + ODD * 3)
    found = sharding.shuffle_to_shards(docs, bucket_bytes=20_000).collect()
    slots = {}
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(found) == 527 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = sharding.shuffle_to_shards(docs.repartition(5), bucket_bytes=20_000).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    assert [r["doc_id"] for r in sorted(found, key=lambda r: (r["slot"], r["shard"]))] != sorted(
        r["doc_id"] or 0 for r in found)


def test_pipeline_cuts_a_repeated_line_in_every_source(spark):
    import corpus_pipeline

    rows, clean = [], {}
    for source, every in (("often", 7), ("seldom", 12)):
        for i in range(240):
            # A greeting that one in 40 documents has is their own.
            clean[len(rows)] = f"text {source} {i}" + ("\nKind regards" if i % 40 == 1 else "")
            rows.append((len(rows), clean[len(rows)] + ("\nAll rights reserved." if i % every == 0 else ""), source))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_chars", F.lit(0))
    found = by_id(corpus_pipeline.without_site_lines(spark, docs, ""))
    assert {i: r["text"] for i, r in found.items()} == clean


def test_pipeline_stages_return_documents(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns and 0 < result.count()
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert corpus_pipeline.run(spark, folder).filter(F.size("token_ids") > 0).count() > 0


def test_encoder_remembers_only_what_is_asked_for():
    with open(queries.tokenizer_file(), "rb") as file:
        definition = file.read()
    ids, texts = bpe.TrieEncoder(definition, texts=False), bpe.TrieEncoder(definition)
    for word in ids.split(["some words, und auch längere"])[0]:
        texts.split([word])
        decimal, decoded = texts.known[word]
        assert ids.known[word] == np.array(decimal.split(","), np.int32).tobytes() and decoded == word.encode()
