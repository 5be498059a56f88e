"""Hashes of every fixed-length substring of a byte buffer, in numpy.

A text is turned into hashes of all its 1-, 2-, 4-, ... byte substrings by
doubling; any fixed length is then a combination of those. Two equal substrings
have equal hashes wherever they lie, so hashes can be compared across documents,
tasks and machines.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def substring_hashes(data: np.ndarray, lengths: list[int]) -> list[np.ndarray]:
    """For each length, the hash of ``data[i:i + length]`` for every i it fits at."""
    found: list[np.ndarray | None] = [None] * len(lengths)
    taken = [0] * len(lengths)
    hashes, size = BYTE_VALUES[data], 1
    while True:
        for k, length in enumerate(lengths):
            if length & size:
                # bits are taken from the lowest up: each new part stands before those taken
                room = len(data) - (taken[k] + size) + 1
                if room <= 0:
                    found[k] = np.empty(0, np.uint64)
                elif found[k] is None:
                    found[k] = hashes[:room].copy()
                else:
                    weight = np.uint64(pow(_BASE, taken[k], 1 << 64))
                    found[k] = hashes[:room] * weight + found[k][size : size + room]
                taken[k] += size
        if size * 2 > max(lengths) or len(hashes) <= size:
            break
        weight = np.uint64(pow(_BASE, size, 1 << 64))
        hashes = hashes[:-size] * weight + hashes[size:]
        size *= 2
    return [h if h is not None and taken[k] == lengths[k] else np.empty(0, np.uint64)
            for k, h in enumerate(found)]


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the least value in every run of ``width`` values (the first of equal ones).

    Values are compared by their upper 40 bits; buffers hold fewer than 2**24 values.
    """
    if len(values) < width:
        return np.empty(0, np.int64)
    place = np.uint64((1 << 24) - 1)
    least = (values & ~place) | np.arange(len(values), dtype=np.uint64)
    size = 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = width - size
    if rest:
        least = np.minimum(least[:-rest], least[rest:])
    return (least & place).astype(np.int64)
