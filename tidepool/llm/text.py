"""Words of Arrow text columns as 64-bit hashes, computed on whole batches.

Texts stay in their Arrow buffers: a batch becomes one byte array, runs of
letters and digits (or of symbols) are found and hashed with array operations,
and no Python string is made per word.  Work is cut into pieces of about one
megabyte, so memory does not depend on the batch; a longer text is a piece of
its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE, SYMBOL, WORD = 0, 1, 2
PIECE_BYTES = 1 << 20

_KINDS = np.full(256, SYMBOL, np.uint8)
_KINDS[[*range(33), 127]] = SPACE
_KINDS[[i for i in range(256) if chr(i).isalnum() and i < 128 or i >= 128]] = WORD
_KINDS[ord("_")] = WORD

with np.errstate(over="ignore"):
    _POWERS = np.cumprod(np.full(512, 0x9E3779B97F4A7C15, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows (null: none) and where each row starts and ends."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    return data, ends - ends[0]


def pieces(column: pa.Array, lower: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows of about one megabyte together: first row, bytes, row bounds."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if lower:
        column = pc.utf8_lower(column)
    data, bounds = text_bytes(column)
    row = 0
    while row < len(bounds) - 1:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + PIECE_BYTES, "right")) - 1)
        yield row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def runs(data: np.ndarray, bounds: np.ndarray, symbols: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and hashes of the words (and runs of symbols) in ``data``, and each row's share of them.

    The third array has a row's first run at its index and the next row's first after it.
    """
    kind = _KINDS[data]
    if not symbols:
        kind = kind & WORD
    new = kind != SPACE
    if len(kind) > 1:
        inner = new[1:]
        inner &= kind[1:] != kind[:-1]
    firsts = bounds[:-1][bounds[:-1] < len(data)]
    new[firsts] = kind[firsts] != SPACE
    starts = np.flatnonzero(new)
    share = np.searchsorted(starts, bounds)
    if not len(starts):
        return starts, np.zeros(0, np.uint64), share
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    value = (data[starts[0]:].astype(np.uint64) + np.uint64(1)) * (kind[starts[0]:] != SPACE)
    value *= _POWERS[place & 511]
    return starts, mix(np.add.reduceat(value, starts - starts[0])), share


def shingles(words: np.ndarray, share: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of a row, and each row's share of them.

    A row of fewer words has one shingle, of all its words; a row without words has none.
    """
    counts = np.diff(share)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.concatenate(([0], np.cumsum(made)))
    first = np.repeat(share[:-1] - ends[:-1], made) + np.arange(ends[-1])
    left = np.repeat(share[1:], made) - first
    out = np.zeros(len(first), np.uint64)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    for i in range(size):
        out = out * np.uint64(0xC2B2AE3D27D4EB4F) + padded[first + i] * (left > i) + np.uint64(1)
    return mix(out), ends


def row_sums(values: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (one or two dimensions) over each row's share."""
    total = np.zeros((len(share) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(np.diff(share) > 0)
    if len(full):
        total[full] = np.add.reduceat(values, share[full], axis=0)
    return total
