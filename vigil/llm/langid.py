"""Language of each word and text by a linear-chain conditional random field.

Words are runs of letters.  Their beginnings, endings, three-letter pieces and
entries in learned word lists speak for a language; learned transitions say
how often neighbours differ.  Forward-backward gives each word the probability
of every language, also in text that switches between languages, and a text
the language with the highest mean over its words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from vigil.llm.batches import held_out, may_learn, slices, with_fields

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 15
# Words in one chain; a longer text is a row of chains.
CHAIN = 64
# Texts per language a model is fitted on, at most, and chains made of them.
SAMPLE_TEXTS, SAMPLE_CHAINS = 300, 4_000
MEMORY_WORDS = 400_000


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray                      # feature bucket x language
    transitions: np.ndarray                  # language x language, log scale
    lexicon: dict[str, int] = field(default_factory=dict)   # word -> place in languages


def word_features(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of lower-case words, and which word each belongs to.

    A word in angle brackets gives its three-letter pieces, which with a
    bracket are its shortest affixes, and its first and last four characters.
    Lexicon entries have a bucket per language behind the hashed ones.
    """
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass"),
                          np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner, ends = np.repeat(np.arange(len(words)), sizes), np.cumsum(sizes)

    def hashed(at: np.ndarray, n: int) -> np.ndarray:
        value = np.full(len(at), n, np.uint64)
        for place in range(n):
            value = (value ^ codes[at + place]) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
        return (value % np.uint64(BUCKETS)).astype(np.int64)

    triples = np.flatnonzero(np.arange(len(codes)) + 3 <= ends[owner])
    long = np.flatnonzero(sizes >= 4)
    entries = [(i, lexicon[w]) for i, w in enumerate(words) if w in lexicon]
    listed, language = np.array(entries, np.int64).reshape(-1, 2).T
    first, last = ends[long] - sizes[long], ends[long] - 4
    return (np.concatenate([hashed(triples, 3), hashed(first, 4), hashed(last, 4), BUCKETS + language]),
            np.concatenate([owner[triples], long, long, listed]))


def word_scores(flat: np.ndarray, owner: np.ndarray, n: int, weights: np.ndarray) -> np.ndarray:
    """Mean feature weight of each of ``n`` words for each language."""
    sizes = np.bincount(owner, minlength=n)
    return np.stack([np.bincount(owner, column[flat], n) for column in weights.T], axis=1) / sizes[:, None]


def marginals(scores: np.ndarray, valid: np.ndarray, transitions: np.ndarray):
    """Forward-backward over many chains at once.

    ``scores`` is place x chain x language, ``valid`` place x chain.  Returns
    each word's language probabilities and the expected transition counts.
    """
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(transitions - transitions.max())
    ahead = np.empty_like(local)
    for t in range(len(local)):
        ahead[t] = local[t] * (ahead[t - 1] @ step if t else 1.0)
        ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
    back, expected = np.ones_like(local[0]), np.zeros_like(step)
    result = np.empty_like(local)
    for t in range(len(local) - 1, -1, -1):
        result[t] = ahead[t] * back
        result[t] /= result[t].sum(axis=1, keepdims=True)
        if t:
            message = local[t] * back
            both = ahead[t - 1][:, :, None] * step * message[:, None, :]
            both *= (valid[t] / both.sum(axis=(1, 2)))[:, None, None]
            expected += both.sum(axis=0)
            message = message @ step.T
            back = np.where(valid[t][:, None], message / message.sum(axis=1, keepdims=True), 1.0)
    return result, expected


def fit(texts: list[tuple[str, str]], chains: int = SAMPLE_CHAINS, steps: int = 60) -> LanguageModel:
    """Train on (text, language) pairs.

    Half of the training chains are spliced from two texts, so that switches
    between languages are seen.
    """
    rng = np.random.default_rng(0)
    languages = sorted({language for _, language in texts})
    by_language = defaultdict(list)
    for text, language in texts:
        words = LETTERS.findall(text.lower())
        if words:
            by_language[language].append(words)
    counted = {language: Counter(w for ws in rows for w in ws) for language, rows in by_language.items()}
    total = sum(counted.values(), Counter())
    lexicon = {w: languages.index(language) for language, counts in counted.items() for w, n in counts.items()
               if n >= 5 and n > 0.8 * total[w]}
    if not by_language:
        return LanguageModel(languages, np.zeros((BUCKETS + len(languages), len(languages))), np.zeros((len(languages),) * 2))

    length, vocabulary = 24, {}
    words_at = np.full((length, chains), 0)
    labels = np.full((length, chains), -1)
    for chain in range(chains):
        cut = int(rng.integers(4, length - 4)) if chain % 2 else length
        for begin, end in ((0, cut), (cut, length)):
            if begin < end:
                language = list(by_language)[rng.integers(len(by_language))]
                words = by_language[language][rng.integers(len(by_language[language]))]
                start = int(rng.integers(max(1, len(words) - (end - begin) + 1)))
                part = words[start:start + end - begin]
                # A short text is repeated to fill its place.
                for t in range(begin, end):
                    word = part[(t - begin) % len(part)]
                    words_at[t, chain] = vocabulary.setdefault(word, len(vocabulary))
                    labels[t, chain] = languages.index(language)
    flat, owner = word_features(list(vocabulary), lexicon)
    share = 1 / np.bincount(owner)[owner]
    k = len(languages)
    gold = np.eye(k)[labels]
    pairs = np.zeros((k, k))
    np.add.at(pairs, (labels[:-1].ravel(), labels[1:].ravel()), 1)
    weights, transitions = np.zeros((BUCKETS + k, k)), np.zeros((k, k))
    sums = np.full((BUCKETS + k, k), 1e-8), np.full((k, k), 1e-8)
    valid, n = np.ones_like(labels, bool), labels.size
    for _ in range(steps):
        scores = word_scores(flat, owner, len(vocabulary), weights)
        found, expected = marginals(scores[words_at], valid, transitions)
        miss = (gold - found).reshape(-1, k)
        of_word = np.stack([np.bincount(words_at.ravel(), miss[:, j], len(vocabulary)) for j in range(k)], 1)
        slope = np.stack([np.bincount(flat, of_word[owner, j] * share, BUCKETS + k) for j in range(k)], 1)
        for value, gradient, squares in ((weights, slope / n - 1e-7 * weights, sums[0]),
                                         (transitions, (pairs - expected) / n, sums[1])):
            squares += gradient**2
            value += 0.5 * gradient / np.sqrt(squares)
    return LanguageModel(languages, weights, transitions, lexicon)


class Tagger:
    """Applies a model to texts and remembers the scores of the words it has seen."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.languages)))

    def _places(self, texts: list[str | None]) -> list[np.ndarray]:
        """Each text's words as rows of ``scores``."""
        if len(self.known) > MEMORY_WORDS:
            self.known, self.scores = {}, self.scores[:0]
        words = [LETTERS.findall(t.lower()) if t else [] for t in texts]
        new = set().union(*words).difference(self.known)
        # Number signs such as a superscript two are no letters; the word is what remains.
        marked = {w: "".join(filter(str.isalpha, w)) for w in new if not w.isalpha()}
        new = sorted((new - marked.keys()).union(filter(None, marked.values())).difference(self.known))
        if new:
            self.known.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
            self.scores = np.concatenate([self.scores, word_scores(
                *word_features(new, self.model.lexicon), len(new), self.model.weights)])
        self.known.update((w, self.known[letters] if letters else -1) for w, letters in marked.items())
        places = [np.fromiter(map(self.known.__getitem__, ws), np.int64, len(ws)) for ws in words]
        return [p[p >= 0] for p in places]

    def tag(self, texts: list[str | None]) -> list[np.ndarray]:
        """For each text, a row of language probabilities for each of its words."""
        nothing = [np.zeros((0, len(self.model.languages)))] * len(texts)
        if not self.model.languages:
            return nothing
        places = self._places(texts)
        lengths = np.fromiter(map(len, places), np.int64, len(places))
        if not lengths.sum():
            return nothing
        flat, first = np.concatenate(places), np.cumsum(lengths) - lengths
        starts = np.concatenate([np.arange(a, a + n, CHAIN) for a, n in zip(first, lengths)])
        ends = np.append(starts[1:], len(flat))
        at = starts[None, :] + np.arange(int((ends - starts).max()))[:, None]
        valid = at < ends[None, :]
        found, _ = marginals(self.scores[flat[np.where(valid, at, 0)]], valid, self.model.transitions)
        rows = np.empty((len(flat), found.shape[2]))
        rows[at[valid]] = found[valid]
        return np.split(rows, first[1:])


def detect(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` without ``text``, with the language of each text.

    ``lang_pred`` is ``und`` and ``score`` 0 for a null text or one without
    letters.  ``n_switches`` counts neighbouring words of different languages.
    """
    at = df.columns.index(text)
    others = df.drop(text, "lang_pred", "score", "n_switches")
    names = [*others.columns, "lang_pred", "score", "n_switches"]
    places = [df.columns.index(c) for c in others.columns]

    def run(batches):
        tagger = Tagger(model)
        languages = [*model.languages, UNDETERMINED]
        for batch in slices(batches, at, 1_000_000):
            best, scores, switches = [], [], []
            for rows in tagger.tag(batch.column(at).to_pylist()):
                share = rows.mean(axis=0) if len(rows) else np.zeros(1)
                best.append(languages[int(share.argmax())] if len(rows) else UNDETERMINED)
                scores.append(min(1.0, float(share.max())))
                switches.append(int(np.count_nonzero(np.diff(rows.argmax(axis=1)))) if len(rows) else 0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in places), pa.array(best), pa.array(scores),
                 pa.array(switches, pa.int64())],
                names=names)

    return df.mapInArrow(run, with_fields(
        others.schema, "lang_pred string, score double, n_switches long"))


def fit_model(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Fit on about ``sample_texts`` documents of each language, picked by a hash.

    Only documents outside the held-out third with a text and a language are used.
    """
    known = docs.select("doc_id", "text", "lang").filter(
        may_learn(F.col("doc_id")) & F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return fit([])
    share = F.create_map(*(F.lit(x) for lang, n in sorted(counts.items())
                           for x in (lang, min(1.0, sample_texts / n))))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    picked = (known.filter(drawn < F.element_at(share, F.col("lang")))
              .orderBy(F.xxhash64("doc_id"), F.xxhash64("text")).limit(2 * sample_texts * len(counts)))
    return fit([(r["text"], r["lang"]) for r in picked.select("text", "lang").toLocalIterator()])


def detect_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every document."""
    return detect(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model)
