"""Find benchmark items in documents, up to small edits.

A random walk turns a word sequence into a string in which few edits become few
changed places (the CGK embedding). Windows of documents as long as an item are
embedded like the items, and a window that agrees with an item in a few sampled
places, in any of many repetitions, is verified by its exact edit distance.

Embedding every window would be slow, so only those go on that share enough
runs of three words with the items: each edit breaks three such runs at most,
so no window within the edit limit is lost here.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from riskforge.llm.bytetext import (SEPARATORS, layout, mix, ngram_hash, prefix_hash, slices, span_hash,
                                    word_spans)

GRAM = 3
#: Sampled places of an embedding that must agree.
PLACES = 2
_MOST_REPEATS = 512
_TRIED = 128
#: Items embedded at once, which bounds memory.
_AT_ONCE = 500
_FILTER_BITS = 20
#: Items with fewer words are matched exactly.
SHORT = 5


def edit_limit(words: int, similarity: float) -> int:
    """Edits allowed in an item, few enough to leave one run of three words whole."""
    return max(0, min(int((1 - similarity) * words + 1e-9), (words - GRAM) // GRAM))


def embed(words: np.ndarray, lengths: np.ndarray, repeats: int) -> np.ndarray:
    """Hashes of ``PLACES`` sampled places in ``repeats`` walks over each row of word hashes.

    A walk reads a word and then stays or moves on, as a random function of the
    word and the step tells; rows with the same word there make the same move.
    """
    longest = int(lengths.max(initial=0))
    seeds = mix((1 + np.arange(2 * longest)[:, None] * _MOST_REPEATS + np.arange(repeats)).astype(np.uint64))
    sampled = np.random.default_rng(5).random((PLACES, _MOST_REPEATS))[:, :repeats]
    stops = (sampled[None] * 2 * lengths[:, None, None]).astype(np.int64)
    rows = np.arange(len(words))[:, None]
    at = np.zeros((len(words), repeats), dtype=np.int64)
    out = np.zeros((len(words), repeats), dtype=np.uint64)
    padded = np.zeros((len(words), longest + 1), dtype=np.uint64)
    padded[:, :words.shape[1]] = words
    for step in range(2 * longest):
        word = padded[rows, at]
        for place in range(PLACES):
            out += np.where(stops[:, place] == step, mix(word + np.uint64(place + 1)), np.uint64(0))
        at = np.minimum(at + (mix(word ^ seeds[step]) & np.uint64(1)).astype(np.int64), lengths[:, None])
    return mix(out + mix(np.arange(repeats, dtype=np.uint64)) + lengths[:, None].astype(np.uint64))


def edit_distance(item: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Least number of word edits that turn ``item`` into some part of each row of ``texts``."""
    place = np.arange(texts.shape[1] + 1)
    best = np.zeros((len(texts), texts.shape[1] + 1), dtype=np.int64)
    for i, word in enumerate(item):
        row = best + 1
        row[:, 1:] = np.minimum(row[:, 1:], best[:, :-1] + (texts != word))
        row[:, 0] = i + 1
        best = np.minimum.accumulate(row - place, axis=1) + place
    return best.min(axis=1)


def _padded(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows of ``lengths`` words from ``starts`` on, filled up with zeros."""
    place = np.arange(int(lengths.max(initial=0)))
    inside = place < lengths[:, None]
    return np.where(inside, words[np.where(inside, starts[:, None] + place, 0)], np.uint64(0))


def split_words(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``word_spans``, but every character of Chinese and Japanese, which have no spaces, is a word."""
    starts, ends, first = word_spans(text, offsets, SEPARATORS)
    signs = np.flatnonzero((text >= 0xE3) & (text <= 0xE9))  # first of the three bytes of U+3000 to U+9FFF
    if not len(signs):
        return starts, ends, first
    cuts = np.unique(np.append(signs, signs + 3))
    word = np.searchsorted(starts, cuts, "right") - 1
    cuts = cuts[(cuts > starts[word]) & (cuts < ends[word])]
    starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
    return starts, ends, np.searchsorted(starts, offsets)


class ItemIndex:
    """Benchmark items, their runs of three words, and the buckets of their embeddings."""

    def __init__(self, texts: list[str], similarity: float, recall: float):
        text, offsets = layout(pa.array(texts, pa.large_string()), lower=True)
        starts, ends, first = split_words(text, offsets)
        self.words = span_hash(prefix_hash(text), starts, ends)
        self.first, self.lengths = first[:-1], np.diff(first)
        self.limits = np.array([edit_limit(int(n), similarity) for n in self.lengths], dtype=np.int64)
        used = np.flatnonzero(self.lengths >= SHORT)
        #: For each number of words, the hashes of the short items and their numbers.
        self.short = {}
        for n in range(1, SHORT):
            if len(items := np.flatnonzero(self.lengths == n)):
                own = np.concatenate([ngram_hash(self.words[first[i]:first[i] + n], n) for i in items])
                order = np.argsort(own, kind="stable")
                self.short[n] = own[order], items[order]
        grams, item, place = [], [], []
        for i in used:
            own = ngram_hash(self.words[first[i]:first[i + 1]], GRAM)
            grams.append(own)
            item.append(np.full(len(own), i))
            place.append(np.arange(len(own)))
        grams, item, place = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (grams, item, place))
        order = np.argsort(grams.astype(np.uint64), kind="stable")
        self.grams, self.gram_item, self.gram_place = grams.astype(np.uint64)[order], item[order], place[order]
        self.likely = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.likely[self.grams >> np.uint64(64 - _FILTER_BITS)] = True

        # Items of like length share their number of walks, so a long item costs short ones nothing.
        self.groups = {}
        for size in np.unique(self._size(self.lengths[used])).tolist():
            own = used[self._size(self.lengths[used]) == size]
            parts = [own[i:i + _AT_ONCE] for i in range(0, len(own), _AT_ONCE)]
            repeats = max(self._repeats(self._rows(part), self.lengths[part], self.limits[part], recall) for part in parts)
            keys = np.concatenate([embed(self._rows(part), self.lengths[part], repeats) for part in parts]).ravel()
            order = np.argsort(keys, kind="stable")
            self.groups[size] = repeats, keys[order], np.repeat(own, repeats)[order]
        self.repeats = max((r for r, _, _ in self.groups.values()), default=1)

    @staticmethod
    def _size(lengths: np.ndarray) -> np.ndarray:
        return np.log2(lengths).astype(np.int64)

    def _rows(self, items: np.ndarray) -> np.ndarray:
        return _padded(self.words, self.first[items], self.lengths[items])

    @staticmethod
    def _repeats(rows: np.ndarray, lengths: np.ndarray, limits: np.ndarray, recall: float) -> int:
        """Walks needed for ``recall`` of the hardest item, tried with as many random edits as are allowed."""
        rng, edited = np.random.default_rng(9), np.zeros_like(rows)
        for i, (n, limit) in enumerate(zip(lengths, limits)):
            words = rows[i, :n].tolist()
            for kind in rng.integers(0, 3, limit):  # replace, remove, insert
                at = int(rng.integers(len(words)))
                words[at:at + (kind < 2)] = [] if kind == 1 else [int(rng.integers(1, 2**63))]
            words = (words + [0] * int(n))[:int(n)]
            edited[i, :n] = np.array(words, dtype=np.uint64)
        met = embed(rows, lengths, _TRIED) == embed(edited, lengths, _TRIED)
        chance = max(float(met.mean(axis=1).min()), 1 / _TRIED)
        return min(_MOST_REPEATS, int(np.ceil(np.log(1 - recall) / np.log(1 - min(chance, 0.99)))))

    def matches(self, column: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Row, item, first word and edit distance of the best match of each item in each text."""
        text, offsets = layout(column, lower=True)
        starts, ends, first = split_words(text, offsets)
        words = span_hash(prefix_hash(text), starts, ends)
        yield from self._short_matches(words, first)
        if len(starts) < GRAM or not len(self.grams):
            return
        grams = ngram_hash(words, GRAM)
        maybe = np.flatnonzero(self.likely[grams >> np.uint64(64 - _FILTER_BITS)])
        low, high = (np.searchsorted(self.grams, grams[maybe], side) for side in ("left", "right"))
        maybe, low, count = maybe[high > low], low[high > low], (high - low)[high > low]
        if not len(maybe):
            return
        shared = np.zeros(len(words) + 1, dtype=np.int64)
        shared[maybe + 1] = 1
        shared = np.cumsum(shared)
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, at = self.gram_item[entry], np.repeat(maybe, count)
        row = np.searchsorted(first, at, "right") - 1
        length, limit = self.lengths[item], self.limits[item]
        # Inserted or removed words before the run may have moved the start by up to ``limit``.
        start = np.clip(at - self.gram_place[entry], first[row], first[row + 1] - 1)
        low, high = np.maximum(start - limit, first[row]), np.minimum(start + length + limit, first[row + 1])
        enough = shared[np.maximum(high - GRAM + 1, low)] - shared[low] >= np.maximum(1, length - GRAM + 1 - GRAM * limit)
        windows = np.unique(np.stack([start, length, row])[:, enough], axis=1)
        if not windows.shape[1]:
            return
        start, length, row = windows
        size = np.minimum(length, first[row + 1] - start)
        pairs = set()
        for group, (repeats, known, items) in self.groups.items():
            own = np.flatnonzero(self._size(length) == group)
            for part in np.array_split(own, max(1, len(own) * repeats >> 22)):
                keys = embed(_padded(words, start[part], size[part]), length[part], repeats)
                low, high = (np.searchsorted(known, keys, side) for side in ("left", "right"))
                pairs |= {(int(part[w]), int(i)) for w, r in zip(*np.nonzero(high > low)) for i in items[low[w, r]:high[w, r]]}
        best: dict[tuple[int, int], tuple[int, int]] = {}
        by_item: dict[int, list[int]] = {}
        for window, i in sorted(pairs):
            by_item.setdefault(i, []).append(window)
        for i, found in by_item.items():
            found, limit = np.array(found), int(self.limits[i])
            own = self.words[self.first[i]:self.first[i] + self.lengths[i]]
            begin = np.maximum(start[found] - limit, first[row[found]])
            until = np.minimum(start[found] + len(own) + limit, first[row[found] + 1])
            for window, distance in zip(found, edit_distance(own, _padded(words, begin, until - begin))):
                if distance <= limit:
                    key, value = (int(row[window]), i), (int(distance), int(start[window] - first[row[window]]))
                    best[key] = min(best.get(key, value), value)
        for (r, i), (distance, at) in sorted(best.items()):
            yield r, i, at, distance


    def _short_matches(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """The first place of each short item in each text."""
        for n, (known, items) in self.short.items():
            grams = ngram_hash(words, n)
            low, high = (np.searchsorted(known, grams, side) for side in ("left", "right"))
            found = {}
            for at in np.flatnonzero(high > low).tolist():
                row = int(np.searchsorted(first, at, "right")) - 1
                if at + n <= first[row + 1]:
                    for item in items[low[at]:high[at]].tolist():
                        found.setdefault((row, item), at - int(first[row]))
            for (row, item), at in found.items():
                yield row, item, at, 0


def _blocks(items: DataFrame, item_key: str, text: str, most: int) -> Iterator[list[tuple]]:
    """Items with text, ``most`` bytes at a time."""
    held, size = [], 0
    for row in items.filter(F.col(text).isNotNull()).select(item_key, text).toLocalIterator():
        held.append(tuple(row))
        size += len(row[1])
        if size > most:
            yield held
            held, size = [], 0
    if held:
        yield held


def find_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", similarity: float = 0.8, recall: float = 0.99,
               block_bytes: int = 32 << 20) -> DataFrame:
    """One row per document and item in it: ``key``, ``item_key``, first_word, n_words, n_edits.

    An item is found if at most a share of 1 - ``similarity`` of its words must be
    changed, added or removed to get a part of the document. Words are compared
    in lower case and without punctuation; every Chinese or Japanese character
    counts as one. Items of fewer than 5 words are found only as they are. Null
    texts and items without a word match nothing, and repeated rows each have
    their own. A large benchmark is sent to the tasks in blocks of
    ``block_bytes``, each against all documents.
    """
    kinds = docs.schema[key].dataType.simpleString(), items.schema[item_key].dataType.simpleString()
    item_type = to_arrow_type(items.schema[item_key].dataType)
    schema = f"key {kinds[0]}, item {kinds[1]}, first_word long, n_words long, n_edits long"
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    context = docs.sparkSession.sparkContext

    def search(block: list[tuple]) -> DataFrame:
        shared = context.broadcast((ItemIndex([x for _, x in block], similarity, recall), [k for k, _ in block]))

        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index, names = shared.value
            for part in slices(batches, "text"):
                rows = list(index.matches(part.column("text")))
                if rows:
                    row, item, at, edits = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("key").take(pa.array(row)), pa.array([names[i] for i in item], item_type), pa.array(at),
                         pa.array(index.lengths[list(item)]), pa.array(edits)],
                        names=["key", "item", "first_word", "n_words", "n_edits"])

        return source.mapInArrow(find, schema)

    found = None
    for block in _blocks(items, item_key, text, block_bytes):
        found = search(block) if found is None else found.union(search(block))
    if found is None:
        found = docs.sparkSession.createDataFrame([], schema)
    return found.withColumnRenamed("key", key).withColumnRenamed("item", item_key)
