"""Word shingles of texts as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash


class WordHashes(dict):
    """Words and their hashes; starts anew when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: bytes, hashes: WordHashes, width: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``width`` words.

    Words are split at ASCII white space, and A-Z count as a-z. A text with fewer words is
    one shingle; one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    value = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    n = len(words) - width + 1
    code = np.full(n, width, np.uint64)
    for k in range(width):
        code = (code ^ (code >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + value[k:k + n]
    return np.unique(code)
