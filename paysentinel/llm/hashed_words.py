"""Word and shingle hashes of many texts at once, as numpy arrays.

Texts are lower-cased A-Z only and split at ASCII white space.  All functions work on
whole texts and treat null as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\x0b\x0c\r")] = True
_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_BYTE[_SPACE] = 0
_STEP = int(_rng.integers(0, 2**63)) * 2 + 1
_SHINGLE = _rng.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones((2, 1), np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> np.ndarray:
    """Powers of an odd step and of its inverse modulo 2 ** 64, ``n`` at least."""
    global _powers
    if _powers.shape[1] < n:
        factors = np.ones((2, n), np.uint64)
        factors[:, 1:] = [[_STEP], [pow(_STEP, -1, 2**64)]]
        _powers = np.multiply.accumulate(factors, axis=1)
    return _powers


def in_parts(texts: Iterable[bytes | None], part_bytes: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of whole texts of about ``part_bytes`` each, with the place of the first."""
    part, size, first = [], 0, 0
    for i, text in enumerate(texts):
        text = text or b""
        if part and size + len(text) > part_bytes:
            yield first, part
            part, size, first = [], 0, i
        part.append(text)
        size += len(text) + 1
    if part:
        yield first, part


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts in turn, and where each text's words begin.

    The second array has one entry more than there are texts.
    """
    data = np.frombuffer(b"\n" + b"\n".join(texts).lower() + b"\n", np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.cumsum([0] + [len(t) + 1 for t in texts])
    first = np.searchsorted(starts, ends + 1)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    powers = _power_tables(len(data))
    sums = np.add.reduceat(_BYTE[data] * powers[0, : len(data)], starts)
    return mixed(sums * powers[1, starts]), first


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``size`` words within a text, and where each text's begin.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    counts = np.diff(first)
    full = len(words) - size + 1
    rolled = np.zeros(len(words), np.uint64)
    for k in range(size if full > 0 else 0):
        rolled[:full] += words[k : k + full] * _SHINGLE[k]
    for k in range(size - 1):
        short = first[:-1][(counts < size) & (counts > k)]
        rolled[short] = words[short + k] * _SHINGLE[k] + (rolled[short] if k else np.uint64(0))
    own = np.where(counts < size, np.minimum(counts, 1), counts - size + 1)
    begin = np.concatenate([[0], np.cumsum(own)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], own)
    return mixed(rolled[at]), begin
