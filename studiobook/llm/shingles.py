"""Word shingles of a text as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
POSITION_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can be used."""
    x = values ^ (values >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """A hash of every word; A-Z are lower-cased, ASCII white space separates."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingles of a text in ascending order.

    A text of fewer words than a shingle has its whole sequence as its only one;
    a text without words has none.
    """
    w = word_hashes(text or "")
    n = len(w)
    if n == 0:
        return w
    width = min(n, SHINGLE_WORDS)
    total = np.full(n - width + 1, width, np.uint64)
    for i in range(width):
        total += w[i:n - width + 1 + i] * POSITION_FACTORS[i]
    return np.unique(mixed(total))
