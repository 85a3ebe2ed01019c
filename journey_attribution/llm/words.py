"""Words and 64-bit hashes of texts, for code that runs inside Spark tasks."""

from __future__ import annotations

import numpy as np
import xxhash

_LOWER = bytes(range(256)).lower()


def ascii_words(text: str | None) -> list[bytes]:
    """Maximal runs of characters other than space, \\t, \\n, \\v, \\f and \\r,
    as UTF-8, with A-Z in lower case. A null text has none."""
    return text.encode("utf-8", "surrogatepass").translate(_LOWER).split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that close values end up far apart."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of n words, in order; empty if there are fewer words."""
    m = len(hashes) - n + 1
    if m <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:m].copy()
    for k in range(1, n):
        out = mix(out) + hashes[k:k + m]
    return mix(out)
