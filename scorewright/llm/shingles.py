"""Hashes of words, word n-grams and MinHash signatures of a text, in numpy."""

from __future__ import annotations

import numpy as np

WHITE_SPACE = b" \t\n\v\f\r"
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))

_random = np.random.default_rng(20_240_501)
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
BYTE_VALUES[list(WHITE_SPACE)] = 0


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over the whole word."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def word_hashes(text: str | None, ascii_case: bool = False) -> np.ndarray:
    """One 64-bit hash per word, in order; words are lower-cased runs without ASCII white space.

    With ``ascii_case`` only A to Z are lower-cased.
    """
    text = text or ""
    codes = np.frombuffer(text.encode().lower() if ascii_case else text.lower().encode(), np.uint8)
    values = BYTE_VALUES[codes]
    in_word = values != 0
    starts = np.flatnonzero(in_word & ~np.concatenate(([False], in_word[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.add.reduceat(values * _powers(BASE, len(values)), starts)
    return _mixed(sums * _powers(INVERSE, len(values))[starts])


def shingle_set(text: str | None, words: int = 5, ascii_case: bool = False) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams; a shorter text is one n-gram, an empty one has none."""
    hashes = word_hashes(text, ascii_case)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    n = len(hashes) - width + 1
    combined = np.zeros(n, np.uint64)
    for i, power in enumerate(_powers(BASE, width)):
        combined += hashes[i : i + n] * power
    return np.unique(_mixed(combined + np.uint64(width)))


def set_digest(shingles: np.ndarray) -> bytes:
    """128 bits that two texts share when their n-gram sets are equal."""
    return np.array([shingles.sum(dtype=np.uint64), _mixed(shingles * BASE).sum(dtype=np.uint64)], "<u8").tobytes()


class MinHash:
    """Signatures of ``bands`` x ``rows`` minima, returned as one hash per band."""

    def __init__(self, bands: int, rows: int, seed: int = 1):
        draw = np.random.default_rng(seed)
        n = bands * rows
        self.bands, self.rows = bands, rows
        self.factors = draw.integers(0, 2**31, (n, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.masks = draw.integers(0, 2**32, (n, 1), dtype=np.uint32)
        self.weights = _powers(BASE, rows)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        low = (shingles >> np.uint64(32)).astype(np.uint32)
        minima = np.full(self.bands * self.rows, 2**32 - 1, np.uint32)
        for i in range(0, len(low), 2048):
            minima = np.minimum(minima, ((low[i : i + 2048] ^ self.masks) * self.factors).min(axis=1))
        return minima

    def band_hashes(self, shingles: np.ndarray) -> np.ndarray:
        minima = self.minima(shingles)
        sums = (minima.reshape(self.bands, self.rows) * self.weights).sum(axis=1, dtype=np.uint64)
        return _mixed(sums + np.arange(self.bands, dtype=np.uint64) * BASE).view(np.int64)


def bands_for(similarity: float, recall: float, rows: int = 8) -> int:
    """Bands of ``rows`` minima with which a pair of this similarity meets in some band with this probability."""
    return int(np.ceil(np.log1p(-recall) / np.log1p(-(similarity**rows))))
