"""Words of whole texts as 64-bit hashes, computed for many texts at a time.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Hashing works on one byte buffer per block of texts
with NumPy, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C17
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_POWERS: dict[str, np.ndarray] = {}


@dataclass
class WordBlock:
    """Words of consecutive texts.

    ``hashes``, ``begins`` and ``ends`` (byte offsets in ``data``) have an
    entry per word; text i of the block owns words ``first[i]:first[i + 1]`` and
    ends before the line feed at ``text_ends[i]``.
    """

    start: int
    data: bytes
    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    text_ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    if length > len(_POWERS.get("up", ())):
        inverse = pow(_MULTIPLIER, -1, 2**64)
        tables = []
        for factor in (_MULTIPLIER, inverse):
            table = np.full(max(length, 2 * BLOCK_BYTES), factor, dtype=np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        if length > 4 * BLOCK_BYTES:  # one very long text: do not keep its tables
            return tables[0], tables[1]
        _POWERS["up"], _POWERS["down"] = tables
    return _POWERS["up"], _POWERS["down"]


def _split(start: int, encoded: list[bytes], lower: bool) -> WordBlock:
    data = b"\n".join(encoded) + b"\n"
    codes = np.frombuffer(data, dtype=np.uint8)
    space = _SPACE[codes]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space))))
    begins, ends = edges[0::2], edges[1::2]
    up, down = _powers(len(codes) + 1)
    values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
    sums = np.empty(len(codes) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(values[codes] * up[: len(codes)], dtype=np.uint64, out=sums[1:])
    hashes = mix((sums[ends] - sums[begins]) * down[begins])
    bounds = np.concatenate(([0], np.cumsum([len(x) + 1 for x in encoded])))
    return WordBlock(start, data, hashes, begins, ends, np.searchsorted(begins, bounds), bounds[1:] - 1)


def word_blocks(texts: list[str | None], lower: bool = False) -> Iterator[WordBlock]:
    """Split texts (None: no words) in blocks of about a megabyte; ``lower`` folds A-Z first."""
    start, held, size = 0, [], 0
    for i, text in enumerate(texts):
        encoded = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(encoded) > BLOCK_BYTES:
            yield _split(start, held, lower)
            start, held, size = i, [], 0
        held.append(encoded)
        size += len(encoded) + 1
    if held:
        yield _split(start, held, lower)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of ``size`` consecutive words; a shorter sequence counts as one shingle."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    joined = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for i in range(size):
        joined = joined * np.uint64(_MULTIPLIER) + hashes[i : len(hashes) - size + 1 + i]
    return np.unique(mix(joined))
