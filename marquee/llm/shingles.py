"""Hashes of words and of word shingles for many texts at once, in numpy.

Words are runs of characters other than white space (space and the control characters 9
to 13), with A to Z lower-cased.  A word's hash is a polynomial over its bytes, taken from
running sums, so a block of texts costs a few passes over its bytes whatever its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Bytes of text hashed at once; longer texts are hashed alone.
BLOCK = 1 << 20
_SEED = np.random.default_rng(20240229)
_BYTE = _SEED.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = _SEED.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base, and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.full(size, x, np.uint64)) for x in (_BASE, pow(_BASE, -1, 1 << 64)))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of any part ``a:b`` of ``data`` follows as
    ``(sums[b] - sums[a]) * scale[a]``, before mixing."""
    up, down = _powers(1 << (max(BLOCK * 2, len(data)) - 1).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=sums[1:])
    return sums, down


def blocks(texts: list[str]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of encoded texts of about BLOCK bytes, each with the index of its first."""
    first, size, run = 0, 0, []
    for i, text in enumerate(texts):
        data = text.encode()
        if run and size + len(data) > BLOCK:
            yield first, run
            first, size, run = i, 0, []
        run.append(data)
        size += len(data) + 1
    if run:
        yield first, run


def word_hashes(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of texts: index of the first text, the hashes of all words in order, and
    where each text's words begin in them (one more entry than texts)."""
    for first, run in blocks(texts):
        data = np.frombuffer(b" ".join(run) + b" ", np.uint8)
        ends = np.cumsum([len(x) + 1 for x in run])
        inside = ~_SPACE[data]
        edge = np.flatnonzero(np.diff(inside, prepend=False))
        begin, end = edge[::2], edge[1::2]
        sums, scale = running_hash(_LOWER[data])
        words = mixed((sums[end] - sums[begin]) * scale[begin])
        yield first, words, np.concatenate([[0], np.searchsorted(begin, ends)])


def shingle_sets(texts: list[str], size: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its different shingles of ``size`` words.  A text
    with fewer words has one shingle, the whole sequence; a text without words has none."""
    for _, words, starts in word_hashes(texts):
        n = max(0, len(words) - size + 1)
        runs = np.zeros(n, np.uint64)
        for k in range(size):
            runs += words[k: n + k] * _PLACE[k]
        runs = mixed(runs)
        for a, b in zip(starts, starts[1:]):
            if b - a >= size:
                yield np.unique(runs[a: b - size + 1])
            elif b > a:
                whole = (words[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64, keepdims=True)
                yield mixed(whole + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
