"""Word shingles of a text and their MinHash sketches, in numpy.

A word is a run of bytes other than space and 0x09-0x0D.  Words are hashed
with a fixed 64-bit hash, so every executor sees the same values.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 28, 4
LOW_BITS = 4                      # bits kept of each minimum
PERMUTATIONS = BANDS * BAND_ROWS

_rng = np.random.default_rng(20240229)
_PLACE = _rng.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * 2 + 1
_SHORT = _rng.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64)
_MULTIPLY = _rng.integers(1, 2**63, PERMUTATIONS, dtype=np.uint64) * 2 + 1
_ADD = _rng.integers(1, 2**63, PERMUTATIONS, dtype=np.uint64)
_BAND = _rng.integers(1, 2**63, (BANDS, BAND_ROWS), dtype=np.uint64) * 2 + 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles, letters A-Z lower-cased.

    A text with one to four words has one shingle, its whole word sequence;
    a text without words (or None) has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    n = len(words)
    if not n:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, n)
    if n < SHINGLE_WORDS:
        return mix((hashed * _PLACE[:n]).sum(keepdims=True) + _SHORT[n:n + 1])
    total = np.zeros(n - SHINGLE_WORDS + 1, np.uint64)
    for place in range(SHINGLE_WORDS):
        total += hashed[place:n - SHINGLE_WORDS + 1 + place] * _PLACE[place]
    total = np.sort(mix(total))
    return total[np.concatenate(([True], total[1:] != total[:-1]))]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a non-empty set under each of the permutations."""
    least = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 256):
        part = shingles[start:start + 256]
        values = part[None, :] * _MULTIPLY[:, None]
        values += _ADD[:, None]
        values ^= values >> np.uint64(29)
        np.minimum(least, values.min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, equal only for equal minima in all its rows."""
    keys = (mix(least).reshape(BANDS, BAND_ROWS) * _BAND).sum(axis=1, dtype=np.uint64)
    return mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def pack_low_bits(least: np.ndarray) -> bytes:
    """The lowest bits of each minimum, two minima per byte."""
    low = (mix(least) & np.uint64(2**LOW_BITS - 1)).astype(np.uint8)
    return ((low[0::2] << np.uint8(LOW_BITS)) | low[1::2]).tobytes()
