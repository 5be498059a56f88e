"""Words of whole Arrow text columns as flat numpy arrays, without Python strings.

A column's bytes are one buffer. Words are found from a table of word bytes, and
each gets a 64-bit hash that depends only on its own bytes, so hashes can be
counted, joined and compared across tasks.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from warchest.llm.rolling import BYTE_VALUES, mix

#: A-Z folded to a-z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Digits, letters and every non-ASCII byte belong to words.
TEXT_WORD = np.ones(256, bool)
TEXT_WORD[:128] = False
for _first, _last in ((48, 58), (65, 91), (97, 123)):
    TEXT_WORD[_first:_last] = True

#: Anything but a space or one of the control characters 9 to 13.
SPACED_WORD = np.ones(256, bool)
SPACED_WORD[32] = False
SPACED_WORD[9:14] = False

_BASE = 0xD1342543DE82EF95
_PIECE = 1 << 20


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for one piece of buffer."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(_PIECE + 1, base, np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps))
    return tables[0], tables[1]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the n + 1 bounds of its rows; null is empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    if isinstance(column, (pa.LargeStringArray, pa.LargeBinaryArray)):
        kind = np.int64
    else:
        kind = np.int32
    _, bounds, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(bounds, kind)[column.offset : column.offset + len(column) + 1]
    bounds = bounds.astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


Batches = Iterator[pa.RecordBatch]


def tidy(step: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``step`` for ``mapInArrow``, returning its memory to the system when a task ends.

    Spark keeps Python workers for later tasks; without this, each holds on to what its
    largest task needed, beside the memory that other steps need by then.
    """

    def run(batches: Batches) -> Batches:
        try:
            yield from step(batches)
        finally:
            gc.collect()
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
            if trim:
                trim(0)

    return run


@dataclass
class Words:
    """Words in order of appearance: their row, their bytes' bounds in the buffer, their hash."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    key: np.ndarray


def words_of(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> Words:
    """All words of all rows. ``data`` holds the rows' bytes, lower-cased by the caller if wanted."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts_row = np.zeros(len(data) + 1, bool)
    starts_row[bounds[:-1]] = True
    first |= starts_row & inside
    start = np.flatnonzero(first)
    last = inside[:-1] & (~inside[1:] | starts_row[1:])
    stop = np.flatnonzero(last) + 1
    row = np.searchsorted(bounds, start, side="right") - 1
    return Words(row, start, stop, _keys(data, start, stop))


def _keys(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of each word: a polynomial over its bytes, from running sums over pieces of buffer."""
    keys = np.empty(len(start), np.uint64)
    up, down = _powers()
    at = 0
    while at < len(start):
        begin = start[at]
        until = max(at + 1, np.searchsorted(stop, begin + _PIECE, side="right"))
        if stop[at] - begin > _PIECE:  # one word longer than a piece: hash it part by part
            key = np.uint64(0)
            for part in range(begin, stop[at], _PIECE):
                piece = BYTE_VALUES[data[part : min(part + _PIECE, stop[at])]]
                key = mix(np.array([key + (piece * up[: len(piece)]).sum()], np.uint64))[0]
            keys[at] = key
            at += 1
            continue
        piece = BYTE_VALUES[data[begin : stop[until - 1]]]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * up[: len(piece)], out=sums[1:])
        low, high = start[at:until] - begin, stop[at:until] - begin
        keys[at:until] = (sums[high] - sums[low]) * down[low]
        at = until
    return mix(keys)


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20, rows: int = 4096
           ) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts of at most ``rows`` rows whose texts add up to ``limit`` bytes, or one row."""
    _, bounds = text_buffer(batch.column(column))
    at = 0
    while at < batch.num_rows:
        until = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1)
        until = min(until, at + rows)
        yield batch.slice(at, until - at)
        at = until
