"""Hashes of many stretches of one text at once.

A polynomial over the text's bytes, summed up once, gives the hash of any stretch from two sums.
The values depend on the bytes alone, so they agree between processes and machines.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

_up = np.ones(1, dtype=np.uint64)
_down = np.ones(1, dtype=np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse, at least ``n`` of each."""
    global _up, _down
    if len(_up) < n:
        size = max(n, 2 * len(_up), 1 << 14)
        for name, base in (("_up", BASE), ("_down", pow(BASE, -1, 1 << 64))):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            globals()[name] = np.multiply.accumulate(factors)
    return _up, _down


def mix(h: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums over the bytes, from which ``stretch_hashes`` takes any stretch."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(len(data))[0][:len(data)], out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of the bytes from each start to its end (exclusive)."""
    return mix((sums[ends] - sums[starts]) * _powers(len(sums))[1][starts])


def word_hashes(text: str | None) -> np.ndarray:
    """A hash per word, A-Z lower-cased; words are what ASCII white space separates."""
    data = np.frombuffer((text or "").encode("utf-8").lower(), dtype=np.uint8)  # bytes lower only A-Z
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1])
    return stretch_hashes(prefix_sums(data), edges[0::2], edges[1::2])


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    words = word_hashes(text)
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    runs = np.zeros(n, dtype=np.uint64)
    for j in range(min(size, len(words))):
        runs = runs * np.uint64(BASE) + words[j:j + n]
    return np.unique(mix(runs + np.uint64(min(size, len(words)))))
