"""Hashed words of whole Arrow text columns: runs of letters, digits and non-ASCII characters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tiffin.llm import hashing

# Bytes of a word: ASCII digits and letters, and every byte of a non-ASCII character.
WORD = np.zeros(256, dtype=bool)
WORD[48:58] = WORD[65:91] = WORD[97:123] = WORD[128:] = True


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans, worked out for a few megabytes at a time however long the text is."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + hashing.SLICE_BYTES, side="right")))
        first = starts[at]
        sums = hashing.prefix_sums(data[first : ends[stop - 1]])
        out[at:stop] = hashing.span_hashes(sums, starts[at:stop] - first, ends[at:stop] - first)
        at = stop
    return out


def word_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, word hashes, where each row's words begin) for runs of rows.

    A-Z are lower-cased first.  The last array has one entry more than the run has rows.  Null
    texts have no words.
    """
    for row, data, offsets in hashing.text_slices(column):
        data = hashing.LOWER[data]
        starts, ends = hashing.word_spans(WORD[data], offsets)
        yield row, _span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def hashed(text: str) -> np.ndarray:
    """Word hashes of one text."""
    return np.concatenate([np.zeros(0, dtype=np.uint64), *(h for _, h, _ in word_slices(pa.array([text], pa.string())))])
