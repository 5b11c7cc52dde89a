"""Whole columns of text as one byte buffer: word spans and span hashes.

The operators below look at every byte of a corpus. Doing that per string in
Python is slow, so a slice of a column is laid out as one UTF-8 buffer with
row offsets, and words, n-grams and windows are found with array operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space: the only separators of plain words.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: White space and ASCII punctuation: the separators of normalised words.
SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[:128] = [not chr(c).isalnum() for c in range(128)]

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterable[pa.RecordBatch], column: str,
           most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``most`` bytes of ``column``.

    A single longer text still comes whole, in a slice of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def layout(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all rows one after another, and the offsets of the rows. Null counts as empty."""
    if lower:
        column = pc.utf8_lower(column)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    text = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]]
    return text, offsets - offsets[0]


def word_spans(text: np.ndarray, offsets: np.ndarray,
               separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the index of its first word (one more at the end)."""
    inside = np.zeros(len(text) + 1, dtype=bool)
    inside[:-1] = ~separators[text]
    follows = np.zeros(len(text) + 1, dtype=bool)
    follows[1:] = inside[:-1]
    follows[offsets] = False
    starts = np.flatnonzero(inside & ~follows)
    goes_on = inside.copy()
    goes_on[offsets] = False
    ends = np.flatnonzero(inside[:-1] & ~goes_on[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def prefix_hash(text: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes, from which ``span_hash`` takes those of spans."""
    global _powers, _inverse_powers
    if len(_powers) <= len(text):
        n = max(len(text) + 1, 1 << 20)
        steps = np.full(n, _MULTIPLIER, dtype=np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = _INVERSE
        _inverse_powers = np.multiply.accumulate(steps)
    out = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[text] * _powers[:len(text)], out=out[1:])
    return out


def span_hash(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans; equal bytes have equal hashes wherever they stand."""
    return mix((prefixes[ends] - prefixes[starts]) * _inverse_powers[starts])


def ngram_hash(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive word hashes (empty if there are fewer words)."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        out = out * np.uint64(_MULTIPLIER) + words[i:i + count]
    return mix(out)


def row_of(bounds: np.ndarray) -> np.ndarray:
    """For bounds of consecutive rows, the row number of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
