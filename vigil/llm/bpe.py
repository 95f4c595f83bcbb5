"""Byte-pair encoding of whole texts by depth-first traversal of a word trie.

The distinct words of a batch, in sorted order, are a trie in depth-first
order: a word keeps the states of the prefix it shares with the word before it
and only its own tail is computed.  The state of a prefix is the last token of
its encoding.  That token is the one vocabulary entry that ends the prefix and
that merges would leave apart from the last token of what stands before it, so
each state follows from shorter prefixes and a word's encoding is read by
walking back from its end.

Texts may be null (encoded as empty), empty or of any length; special token
strings inside a text become their special ids, as the public tokenizers
library does with ``add_special_tokens=False``.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from vigil.llm.batches import slices, with_fields

# Letters and digits that came after Unicode 16, the version the tokenizers library splits by; it
# takes them for symbols.
NEW_CHARACTERS = (
    r"\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    r"\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee"
    r"\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f"
    r"\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6"
    r"\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2"
    r"\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    r"\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    r"\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed"
    r"\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    r"\U000323b0-\U00033479\U0003d000-\U0003fc3f")
LETTER, NUMBER = rf"[\p{{L}}--[{NEW_CHARACTERS}]]", rf"[\p{{N}}--[{NEW_CHARACTERS}]]"
SYMBOL = rf"[[^\s\p{{L}}\p{{N}}]||[{NEW_CHARACTERS}]]"
SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?{LETTER}+| ?{NUMBER}+| ?{SYMBOL}+|\s+(?!\S)|\s+",
                      regex.VERSION1)
# Words remembered by one Python worker before it starts afresh.
MEMORY_WORDS = 350_000


def _latin_split() -> re.Pattern:
    """The same split for texts within Latin-1, its character classes written out: twice as fast."""
    def members(kind: str) -> str:
        return "".join(re.escape(chr(c)) for c in range(256) if regex.match(kind, chr(c)))

    letters, numbers, spaces = members(r"\p{L}"), members(r"\p{N}"), members(r"\s")
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+"
                      f"| ?[^{spaces}{letters}{numbers}]+|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


LATIN_SPLIT = _latin_split()


def split_words(text: str) -> list[str]:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return SPLIT.findall(text)
    return LATIN_SPLIT.findall(text)


def _byte_of_char() -> dict[str, int]:
    """Printable Latin-1 characters stand for their own byte, code points from 256 for the rest."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TrieEncoder:
    """Encodes words with one vocabulary and remembers the words it has seen.

    It keeps their ids or, with ``texts``, the ids as text and the decoded bytes.
    """

    def __init__(self, definition: bytes, texts: bool = True):
        self.texts = texts
        spec = json.loads(definition)
        vocabulary, byte_of = spec["model"]["vocab"], _byte_of_char()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = {i: bytes(byte_of[c] for c in t)
                            for t, i in vocabulary.items() if t not in special}
        self.token_of = {b: i for i, b in self.token_bytes.items()}
        self.token_bytes |= {i: t.encode() for t, i in special.items()}
        self.token_starts = {b[:n] for b in self.token_of for n in range(1, len(b) + 1)}
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocabulary[left], vocabulary[right]] = rank, vocabulary[left + right]
        self.made_of = {made: (rank, pair) for pair, (rank, made) in self.merges.items()}
        self.special = special
        self.split_special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")"
        ) if special else None
        self._stay_apart: dict[tuple[int, int], bool] = {}
        self.forget()

    def forget(self) -> None:
        """Drop remembered words: each has its ids as int32 bytes or, with ``texts``, as text beside its decoded bytes."""
        self.known = {}
        if len(self._stay_apart) > 2 * MEMORY_WORDS:
            self._stay_apart.clear()
        for text, token in self.special.items():
            self._remember(text, [token])

    def release(self) -> None:
        """Give back what was remembered; the worker may go on to do other work."""
        self._stay_apart.clear()
        self.forget()

    def _remember(self, word: str, ids: list[int]) -> None:
        self.known[word] = ((",".join(map(str, ids)), b"".join(map(self.token_bytes.__getitem__, ids)))
                            if self.texts else array("i", ids).tobytes())

    def _merge(self, parts: list[int]) -> list[int]:
        """Apply merges, lowest rank and leftmost first, until none is left."""
        while len(parts) > 1:
            found = [(*self.merges[pair], at) for at, pair in enumerate(zip(parts, parts[1:]))
                     if pair in self.merges]
            if not found:
                break
            _, merged, at = min(found, key=lambda f: (f[0], f[2]))
            parts[at:at + 2] = [merged]
        return parts

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The symbols that stand at one edge of a token while it is built up.

        With each comes the rank of the merge that takes it up; the whole
        token stays.  ``side`` is 0 for the left edge and 1 for the right.
        """
        edge, until = [], float("inf")
        while True:
            edge.append((token, until))
            if token not in self.made_of:
                return edge
            until, pair = self.made_of[token]
            token = pair[side]

    def _follows(self, before: int, token: int) -> bool:
        """Whether merges leave the two tokens apart where they stand side by side.

        They do unless a pair across the border is due while both its symbols
        stand there; of equal ranks the leftmost merge comes first.
        """
        if before < 0:
            data = self.token_bytes[token]
            fits = self._merge([self.token_of[data[i:i + 1]] for i in range(len(data))]) == [token]
        else:
            fits = True
            for left, left_until in self._edge(before, 1):
                for right, right_until in self._edge(token, 0):
                    due = self.merges.get((left, right))
                    if due and due[0] < left_until and due[0] <= right_until:
                        fits = False
        self._stay_apart[before, token] = fits
        return fits

    def encode_words(self, words: list[bytes]):
        """Yield (word, ids) in trie order.

        ``last`` holds the last token of each prefix, ``reach`` where the
        longest ending that begins some token starts; it never moves back.
        """
        last, reach, previous = [-1], [0], b""
        token_of, token_starts, apart = self.token_of, self.token_starts, self._stay_apart
        for word in sorted(words):
            shared, most = 0, min(len(previous), len(word))
            while shared < most and previous[shared] == word[shared]:
                shared += 1
            del last[shared + 1:], reach[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                start = reach[-1]
                while word[start:end] not in token_starts:
                    start += 1
                reach.append(start)
                while True:
                    token = token_of.get(word[start:end])
                    if token is not None:
                        fits = apart.get((last[start], token))
                        if fits or fits is None and self._follows(last[start], token):
                            last.append(token)
                            break
                    start += 1
            ids, end = [], len(word)
            while end:
                ids.append(last[end])
                end -= len(self.token_bytes[last[end]])
            previous = word
            yield word, ids[::-1]

    def split(self, texts: list[str | None]) -> list[list[str]]:
        """The words of each text, all of them encoded and remembered."""
        if len(self.known) > MEMORY_WORDS:
            self.forget()
        words = []
        for text in texts:
            parts = self.split_special.split(text) if text and self.split_special else [text or ""]
            if len(parts) == 1:
                words.append(split_words(parts[0]))
            else:
                words.append([w for part in parts for w in
                              ([part] if part in self.special else split_words(part))])
        new = set().union(*words).difference(self.known)
        for word, ids in self.encode_words([w.encode() for w in new]):
            self._remember(word.decode(), ids)
        return words


@lru_cache(maxsize=1)
def _encoder(definition: bytes, texts: bool = True) -> TrieEncoder:
    return TrieEncoder(definition, texts)


def _definition(df: DataFrame, tokenizer_path: str):
    """The tokenizer file's content, a few MB whatever the data, for all executors."""
    with open(tokenizer_path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(df: DataFrame, tokenizer_path: str, text: str = "text",
           ids: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of ``text`` in an array column (replacing one of that name)."""
    definition = _definition(df, tokenizer_path)
    kept = df.drop(ids)
    at = kept.columns.index(text)

    def run(batches):
        for batch in slices(batches, at):
            encoder = _encoder(definition.value, False)
            packed = [b"".join(map(encoder.known.__getitem__, words))
                      for words in encoder.split(batch.column(at).to_pylist())]
            offsets = np.concatenate(([0], np.cumsum([len(p) // 4 for p in packed]))).astype("<i4")
            values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]),
                                           [None, pa.py_buffer(b"".join(packed))])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), values)],
                names=[*batch.schema.names, ids])
        _encoder(definition.value, False).release()

    return kept.mapInArrow(run, with_fields(kept.schema, f"`{ids}` array<int>"))


def decode(df: DataFrame, tokenizer_path: str, ids: str = "token_ids",
           text: str = "decoded") -> DataFrame:
    """``df`` with the text of an array of token ids; null ids decode to the empty text."""
    definition = _definition(df, tokenizer_path)
    kept = df.drop(text)
    at = kept.columns.index(ids)

    def run(batches):
        for batch in batches:
            piece = _encoder(definition.value).token_bytes.__getitem__
            texts = [b"".join(map(piece, row or ())).decode("utf-8", "replace")
                     for row in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, text])

    return kept.mapInArrow(run, with_fields(kept.schema, f"`{text}` string"))


def round_trip_digests(df: DataFrame, tokenizer_path: str, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Encode and decode each text; return the token count and digests of both results.

    ``ids_sha256`` digests the decimal ids joined by commas, ``decoded_sha256``
    the decoded text in UTF-8.  A null text counts as empty.
    """
    definition = _definition(df, tokenizer_path)
    picked = df.select(df[key].alias(key), df[text].alias("text"))

    def run(batches):
        for batch in slices(batches, 1):
            encoder = _encoder(definition.value)
            counts, ids, decoded = [], [], []
            for words in encoder.split(batch.column(1).to_pylist()):
                decimal, back = zip(*map(encoder.known.__getitem__, words)) if words else ((),) * 2
                decimal, back = ",".join(decimal), b"".join(back)
                counts.append(decimal.count(",") + 1 if words else 0)
                ids.append(hashlib.sha256(decimal.encode()).hexdigest())
                decoded.append(hashlib.sha256(back.decode("utf-8", "replace").encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded)],
                names=[key, "n_tokens", "ids_sha256", "decoded_sha256"])
        _encoder(definition.value).release()

    return picked.mapInArrow(run, with_fields(
        picked.select(key).schema, "n_tokens long, ids_sha256 string, decoded_sha256 string"))
