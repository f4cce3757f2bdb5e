"""Words of whole texts as arrays of 64-bit hashes, and hashes of word sequences."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: Lower-cases A-Z; digits, letters and all other scripts stay, everything else becomes a space.
ALPHANUMERIC = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
#: Lower-case letters and all other scripts stay, everything else becomes a space.
LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so that multiplying by it loses nothing


def hashes(words: list[bytes]) -> np.ndarray:
    """A hash for each of ``words``."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def alphanumeric_words(text: str | None) -> np.ndarray:
    """Hashes of the runs of letters and digits, with A-Z in lower case."""
    return hashes((text or "").encode("utf-8", "replace").translate(ALPHANUMERIC).split())


def spaced_words(text: str | None) -> np.ndarray:
    """Hashes of what stands between ASCII white space, with A-Z in lower case."""
    return hashes((text or "").encode("utf-8", "replace").lower().split())


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, in order."""
    n = len(words) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = (out ^ words[k : k + n]) * _STEP
        out ^= out >> np.uint64(31)
    return out


def overlapped(runs: np.ndarray, length: int, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, from those of all runs of ``length`` words: two that overlap cover a longer one."""
    while length < size:
        step = min(length, size - length)
        if len(runs) <= step:
            return runs[:0]
        out = (runs[:-step] ^ np.uint64(size)) * _STEP
        out = (out ^ (out >> np.uint64(31)) ^ runs[step:]) * _STEP
        runs, length = out ^ (out >> np.uint64(31)), length + step
    return runs


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` consecutive values."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        span += step
    return values
