"""Hashes of a text's words, computed for the whole text at once."""

from __future__ import annotations

import numpy as np

_POWERS = np.multiply.accumulate(np.full(1 << 12, 0x9E3779B97F4A7C15, np.uint64))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, in order; words are parted by blanks and the ASCII control characters 9 to 13."""
    inside = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, stops = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    letters = codes[inside].astype(np.uint64) + np.uint64(1)
    begins = np.concatenate([[0], np.cumsum(stops - starts)[:-1]])
    place = np.arange(len(letters)) - np.repeat(begins, stops - starts)
    place &= len(_POWERS) - 1
    letters *= _POWERS[place]
    sums = np.add.reduceat(letters ^ (letters >> np.uint64(29)), begins)
    return mix(sums + (stops - starts).astype(np.uint64))
