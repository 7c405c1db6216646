"""Vectorised hashing of the bytes, words and byte windows of Arrow text columns.

Everything here works on whole slices of a text column at once: the bytes of
many texts lie in one buffer, and a word's hash is a difference of two prefix
sums, so no Python code runs per word.  Hashes depend only on the bytes, never
on the process, so any task can recompute them.

A hash is a polynomial in the odd number ``BASE`` modulo 2**64 over a random
64-bit value per byte, finished by a mixing step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
SLICE_BYTES = 1 << 21

_MASK = (1 << 64) - 1
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

# ASCII upper case to lower case; all other bytes, UTF-8 sequences included, stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# The six ASCII white-space bytes: tab, line feed, vertical tab, form feed, carriage return, space.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _geometric(ratio: int, n: int) -> np.ndarray:
    out = np.full(n, ratio & _MASK, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and its inverse modulo 2**64 for i below n (kept between calls)."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        _powers = _geometric(BASE, size)
        _inverses = _geometric(pow(BASE, -1, 1 << 64), size)
    return _powers[:n], _inverses[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` reads the hash of any byte span."""
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_VALUES[data] * powers(len(data))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span ``data[start:end]``, equal for equal bytes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of rows of about ``limit`` bytes.

    A null text has no bytes.  A longer text comes in a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def word_spans(is_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of word bytes; a run never crosses a row offset."""
    if not len(is_word):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    inner = offsets[(offsets > 0) & (offsets < len(is_word))]
    first = np.empty(len(is_word), dtype=bool)
    first[0] = True
    np.logical_not(is_word[:-1], out=first[1:])
    first[inner] = True
    last = np.empty(len(is_word), dtype=bool)
    last[-1] = True
    np.logical_not(is_word[1:], out=last[:-1])
    last[inner - 1] = True
    return np.flatnonzero(first & is_word), np.flatnonzero(last & is_word) + 1


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the white-space separated words of lower-cased (A-Z) texts.

    Returns the hashes in text order and, per row, where its words begin
    (one entry more than rows).
    """
    data = LOWER[data]
    starts, ends = word_spans(~SPACE[data], offsets)
    return span_hashes(prefix_sums(data), starts, ends), np.searchsorted(starts, offsets)


def combined(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive hashes."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        out = out * np.uint64(BASE) + hashes[i : i + n]
    return mix(out)
