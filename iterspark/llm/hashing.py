"""64-bit hashes of words and word windows, computed in Python tasks with NumPy."""

from __future__ import annotations

import numpy as np
import xxhash

#: Distinct words whose hashes a worker keeps before it starts afresh.
REMEMBERED = 300_000
STEP = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_known = _WordHashes()


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of the text, A-Z lower-cased; null has no words."""
    if len(_known) > REMEMBERED:
        _known.clear()
    found = (text or "").encode().lower().split()
    return np.fromiter(map(_known.__getitem__, found), dtype=np.uint64, count=len(found))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of sums so that every range of bits is as good as random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash per run of ``width`` words; with fewer words, one for the whole sequence."""
    if len(hashes) == 0:
        return hashes
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    total = np.zeros(count, dtype=np.uint64)
    for k in range(width):
        total = total * STEP + hashes[k : k + count]
    return mixed(total + np.uint64(width))
