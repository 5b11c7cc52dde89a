"""Find stretches of a text that repeat with a period, and collapse them.

A run is a stretch of words in which words ``period`` apart are the same, such
as a phrase that a crawler or a model has written over and over. Runs may have
any period, so their candidates lie on a harmonic grid: for every period, only
places that are multiples of it are tried. How far a candidate reaches to both
sides is answered by a grammar of the word sequence. The grammar comes from
recompression: in turn, blocks of one symbol and pairs of neighbouring symbols
become new symbols, and equal stretches get equal symbols but for their ends.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskforge.llm.bytetext import mix, row_of, slices

#: Candidates whose reach is found at once, which bounds memory.
_AT_ONCE = 1 << 18
_RUNS = "array<struct<start:long,length:long,period:long>>"


class Grammar:
    """Run-length grammar of a sequence of symbols, for common extensions of two places."""

    def __init__(self, symbols: np.ndarray):
        #: Where the symbols of each level start, and the symbols. Odd levels join blocks, even ones pairs.
        self.levels = [(np.arange(len(symbols) + 1), symbols.astype(np.int64))]
        while len(self.levels[-1][1]) > 1:
            starts, symbols = self.levels[-1]
            first = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
            self._add(starts, symbols[first], np.diff(np.append(first, len(symbols))) - 1, first)
            starts, symbols = self.levels[-1]
            left = (mix(symbols.astype(np.uint64) + np.uint64(len(self.levels) << 40)) & np.uint64(1)).astype(bool)
            second = np.append(False, left[:-1] & ~left[1:])
            first = np.flatnonzero(~second)
            follower = np.append(np.where(second[1:], symbols[1:] + 1, 0), 0)
            self._add(starts, symbols[first], follower[first], first)

    def _add(self, starts: np.ndarray, symbols: np.ndarray, more: np.ndarray, first: np.ndarray) -> None:
        """A level of ``symbols`` in which those with ``more`` in them get new names."""
        joined = np.flatnonzero(more)
        if len(joined):
            _, name = np.unique(symbols[joined] * (int(more.max()) + 1) + more[joined], return_inverse=True)
            fresh = int(symbols.max()) + 1
            symbols = symbols.copy()
            symbols[joined] = fresh + name
        self.levels.append((np.append(starts[first], starts[-1]), symbols))

    def _step(self, level: int, a: np.ndarray, b: np.ndarray, back: int) -> np.ndarray:
        """How far ``a`` and ``b``, where symbols of the level start, can move on over equal ones; 0 if they differ."""
        starts, symbols = self.levels[level]
        left, right = np.searchsorted(starts, a) - back, np.searchsorted(starts, b) - back
        inside = (np.minimum(left, right) >= 0) & (np.maximum(left, right) < len(symbols))
        left, right = np.where(inside, left, 0), np.where(inside, right, 0)
        same = inside & (symbols[left] == symbols[right])
        if level % 2 or level + 1 == len(self.levels):
            return np.where(same, starts[left + 1] - starts[left], 0)
        blocks = self.levels[level + 1][0]  # equal symbols in a row are passed at once
        if back:
            rest = [x - blocks[np.maximum(np.searchsorted(blocks, x) - 1, 0)] for x in (a, b)]
        else:
            rest = [blocks[np.minimum(np.searchsorted(blocks, x, "right"), len(blocks) - 1)] - x for x in (a, b)]
        return np.where(same, np.minimum(*rest), 0)

    def _starts(self, level: int, at: np.ndarray) -> np.ndarray:
        starts = self.levels[level][0]
        return starts[np.minimum(np.searchsorted(starts, at), len(starts) - 1)] == at

    def extend(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """Number of equal symbols from ``a`` and ``b`` on, or before them."""
        moved, top = np.zeros(len(a), dtype=np.int64), np.zeros(len(a), dtype=np.int64)
        sign = -1 if back else 1

        def walk(live: np.ndarray, level: int, until_above: bool) -> np.ndarray:
            """Move on at a level; those that come to a start of the level above stop there if asked to."""
            arrived = []
            while len(live):
                x, y = a[live] + sign * moved[live], b[live] + sign * moved[live]
                if until_above:
                    up = self._starts(level + 1, x) & self._starts(level + 1, y)
                    arrived.append(live[up])
                    live, x, y = live[~up], x[~up], y[~up]
                step = self._step(level, x, y, int(back))
                moved[live] += step
                live = live[step > 0]
            return np.concatenate(arrived) if arrived else live

        live, level = np.arange(len(a)), 0
        while len(live) and level + 1 < len(self.levels):
            live = walk(live, level, True)
            level += 1
            top[live] = level
        for level in range(int(top.max(initial=0)), -1, -1):
            walk(np.flatnonzero(top >= level), level, False)
        return moved


def find_runs(words: np.ndarray, bounds: np.ndarray, least: int, times: int) -> tuple[np.ndarray, ...]:
    """Row, first word, length and smallest period of all runs in rows of word numbers."""
    rows = len(bounds) - 1
    at = np.arange(len(words)) + row_of(bounds)
    text = np.empty(len(words) + rows, dtype=np.int64)
    text[at] = words
    # A symbol of its own ends every row, so that no run goes over it.
    text[bounds[1:] + np.arange(rows)] = int(words.max(initial=0)) + 1 + np.arange(rows)
    size, places, periods = len(text), [], []
    for period in range(1, int(np.diff(bounds).max(initial=0)) // times + 1):
        # A run holds a place of this grid with two periods after it.
        step = period * (times - 2)
        here, then = text[:size - 2 * period:step], text[period:size - period:step]
        found = np.flatnonzero((here == then) & (then == text[2 * period::step])) * step
        found = found[text[found + period - 1] == text[found + 2 * period - 1]]
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), period))
    none = np.zeros(0, dtype=np.int64)
    if not places:
        return none, none, none, none
    place, period = np.concatenate(places), np.concatenate(periods)
    grammar, runs = Grammar(text), []
    for i in range(0, len(place), _AT_ONCE):
        a, q = place[i:i + _AT_ONCE], period[i:i + _AT_ONCE]
        start = a - grammar.extend(a, a + q, back=True)
        end = a + q + grammar.extend(a, a + q)
        long = end - start >= np.maximum(least, times * q)
        runs.append(np.stack([start[long], end[long], q[long]]))
    # Multiples of a period find the same stretch again; the smallest period comes first in this order.
    start, end, period = np.concatenate(runs, axis=1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:len(start)]
    order = np.flatnonzero(new)[np.lexsort((period[new], start[new]))]
    start, end, period = start[order], end[order], period[order]
    row = np.searchsorted(bounds[1:] + np.arange(rows), start, "right")
    return row, start - bounds[row] - row, end - start, period


def _words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a column of texts, and for each text the number of its first word (one more at the end)."""
    split = pc.ascii_split_whitespace(pc.fill_null(column.cast(pa.large_string()), ""))
    flat, row = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy()
    real = pc.greater(pc.binary_length(flat), 0)
    row = row[real.to_numpy(zero_copy_only=False)]
    return flat.filter(real), np.searchsorted(row, np.arange(len(column) + 1))


def _collapse(column: pa.Array, least: int, times: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs and collapsed text of every text."""
    words, bounds = _words(column)
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    row, start, length, period = find_runs(codes, bounds, least, times)
    gone = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(gone, bounds[row] + start + period, 1)
    np.add.at(gone, bounds[row] + start + length, -1)
    kept = np.cumsum(gone)[:-1] == 0
    left = np.append(0, np.cumsum(kept))[bounds].astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(left), words.filter(pa.array(kept)))
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
    first = np.searchsorted(row, np.arange(len(column) + 1)).astype(np.int32)
    return pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(first), runs), pc.binary_join(
        lists, pa.scalar(" ", pa.large_string())).cast(pa.string())


def collapse_runs(docs: DataFrame, text: str = "text", least: int = 6, times: int = 4) -> DataFrame:
    """``docs`` with ``text`` replaced by n_words, runs and collapsed.

    ``runs`` has the first word, length and smallest period of every stretch of
    at least ``least`` words and ``times`` periods (3 or more) that no
    neighbouring word extends, by first word and period. ``collapsed`` has the
    words left, joined by one space, after each run is cut to its first period.
    Words end at ASCII white space. Null counts as empty; repeated rows are
    treated alike. Other columns stay, unless they have one of these names.
    """
    if times < 3:
        raise ValueError("times must be 3 or more")
    new = ["n_words", "runs", "collapsed"]
    source = docs.select(F.struct(*(c for c in docs.columns if c not in (text, *new))).alias("others"),
                         F.col(text).alias("text"))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column("others"), *_collapse(part.column("text"), least, times)],
                                             names=["others", *new])

    schema = StructType(source.select("others").schema.fields
                        + StructType.fromDDL(f"n_words long, runs {_RUNS}, collapsed string").fields)
    return source.mapInArrow(find, schema).select("others.*", *new)
