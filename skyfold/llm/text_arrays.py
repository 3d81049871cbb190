"""Vectorised hashing of the words of many texts at once.

The functions take the buffers behind an Arrow string column, so a batch of
texts is hashed with a fixed number of numpy calls and no loop over words.
A word is a run of bytes other than ``[\\x20\\x09-\\x0D]``; ASCII letters are
compared in lower case unless asked otherwise.  Work goes through blocks of whole rows of about
``BLOCK_BYTES`` so that the temporary arrays stay small; a longer text is a
block of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True
IS_BREAK = np.ones(256, bool)
IS_BREAK[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += np.uint64(32)
_VALUE = LOWER + np.uint64(1)
_CASED_VALUE = np.arange(1, 257, dtype=np.uint64)
_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for i < n; the table grows when a longer text comes."""
    table = _tables.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 2 * BLOCK_BYTES), base, np.uint64)
        table[0] = 1
        _tables[base] = table = np.cumprod(table, dtype=np.uint64)
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_blocks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` for blocks of whole rows; null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, pa.scalar("").cast(column.type))
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + BLOCK_BYTES, side="right")) - 1)
        hi = min(hi, len(column))
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                breaks: np.ndarray = IS_SPACE, cased: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and the offsets of each row's words in them.

    ``breaks`` marks the bytes between words: white space, or with
    ``IS_BREAK`` every ASCII character but letters and digits.  With ``cased``,
    words that differ in case are different.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = breaks[data]
    first = ~space
    first[1:] &= space[:-1]
    rows = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[rows] = ~space[rows]
    last = ~space
    last[:-1] &= first[1:] | space[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_CASED_VALUE if cased else _VALUE)[data] * _powers(_BASE, n), out=total[1:])
    hashes = (total[ends] - total[starts]) * _powers(_INVERSE, n)[starts]
    return mix(hashes), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``k`` consecutive words of a row, in text order, and their offsets by row.

    A row of fewer than ``k`` words has one shingle of all its words; a row
    without words has none.
    """
    n, counts = len(words), np.diff(offsets)
    per_row = np.where(counts > 0, np.maximum(counts - k + 1, 1), 0)
    factors = _powers(0xBF58476D1CE4E5B9, k + 1)[1:]
    out, keep = np.zeros(n, np.uint64), np.ones(n, bool)
    if n >= k:
        out[:n - k + 1] = sum(words[j:n - k + 1 + j] * factors[j] for j in range(k))
    for j in range(1, k):
        late = offsets[1:] - j
        keep[late[late >= offsets[:-1]]] = False
    for i in np.flatnonzero((counts > 0) & (counts < k)):
        part = words[offsets[i]:offsets[i + 1]]
        out[offsets[i]] = (part * factors[:len(part)]).sum(dtype=np.uint64)
        keep[offsets[i]] = True
    return mix(out[keep]), np.concatenate([[0], np.cumsum(per_row)])
