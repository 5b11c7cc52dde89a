"""Quality rules: countable text statistics judged by an isolation forest.

Statistics of every whole text feed an isolation forest: documents that random
splits isolate after few steps are anomalous. The forest and the scaling are
fitted on all rows labelled good; the threshold is calibrated on all labelled
rows of both kinds.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.llm.bytetext import (WHITE_SPACE, layout, ngram_hash, prefix_hash, row_of, slices,
                                    span_hash, word_spans)
from riskforge.session import scratch_path

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[np.frombuffer(b"#*$%&|<>", dtype=np.uint8)] = True
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WINDOW = 8
#: Thresholds tried between 0 and 1.
STEPS = 1 << 16
TREES = 100


def _keyed(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Keys that are equal only within a row."""
    return keys ^ (rows.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _repeats(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once in its row."""
    keyed = _keyed(keys, rows)
    order = np.argsort(keyed, kind="stable")
    same = keyed[order[1:]] == keyed[order[:-1]]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:]] |= same
    out[order[:-1]] |= same
    return out


def count_rules(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for every text of a column."""
    text, offsets = layout(column)
    n = len(offsets) - 1
    prefixes = prefix_hash(text)

    def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds]).astype(np.int64)

    starts, ends, first = word_spans(text, offsets, WHITE_SPACE)
    grams = ngram_hash(span_hash(prefixes, starts, ends), WINDOW)
    rows = row_of(first)
    whole = np.flatnonzero(rows[:len(grams)] == rows[len(rows) - len(grams):])
    repeated = whole[_repeats(grams[whole], rows[whole])]
    cover = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + WINDOW, -1)

    lines = np.zeros(256, dtype=bool)
    lines[10] = True
    line_start, line_end, line_first = word_spans(text, offsets, lines)
    words_before = np.searchsorted(starts, np.stack([line_start, line_end]))
    with_word = np.flatnonzero(words_before[1] > words_before[0])
    line_rows = row_of(line_first)[with_word]
    keys = span_hash(prefixes, line_start[with_word], line_end[with_word])
    _, distinct = np.unique(_keyed(keys, line_rows), return_index=True)
    dup_lines = np.bincount(line_rows, minlength=n) - np.bincount(line_rows[distinct], minlength=n)

    return {"n_words": np.diff(first).astype(np.int64),
            "word_chars": per_row(~WHITE_SPACE[text] & ((text & 0xC0) != 0x80), offsets),
            "n_symbols": per_row(SYMBOLS[text], offsets),
            "n_dup_lines": dup_lines.astype(np.int64),
            "n_repeat_words": per_row(np.cumsum(cover)[:-1] > 0, first)}


def rule_counts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key`` and the counts; a null text counts as empty."""
    def count(batches):
        for part in slices(batches, "text"):
            counts = count_rules(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("key"), *map(pa.array, counts.values())],
                                             names=["key", *counts])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, " + ", ".join(f"{c} long" for c in COUNTS)
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(count, schema).withColumnRenamed("key", key))


def _rates(counts: pd.DataFrame | DataFrame, words) -> list:
    """The rates behind the features, as columns of either kind of table."""
    return [*(1000 * counts[c] / words for c in ("n_symbols", "n_dup_lines", "n_repeat_words")),
            (1 + counts["word_chars"]) / words]


def _scaled(rates: list) -> np.ndarray:
    return np.column_stack([*map(np.log1p, rates[:-1]), np.log(rates[-1])])


def features(counts: pd.DataFrame) -> np.ndarray:
    """Rates per word that compare short with long documents, on log scales."""
    return _scaled([x.to_numpy(float) for x in _rates(counts, counts["n_words"].clip(lower=1))])


class IsolationForest:
    """Trees of random splits anywhere between ``low`` and ``high``; rows in sparse regions have short paths.

    A path ends where fewer than two of every ``sample`` ordinary rows are left.
    :meth:`fit` learns this from counts of any number of rows.
    """

    def __init__(self, trees: int, low: np.ndarray, high: np.ndarray, sample: int = 256, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.sample, self.depth = sample, max(1, math.ceil(math.log2(sample)))
        inner = 2 ** self.depth
        self.column, self.value = np.zeros((trees, inner), dtype=np.int64), np.zeros((trees, inner))
        self.length = np.zeros((trees, inner))
        spread = np.flatnonzero(high > low)
        if len(spread):
            self.column = rng.choice(spread, (trees, inner))
        at = np.arange(trees)
        lows, highs = (np.repeat(np.tile(x, (trees, 1))[:, None], 2 * inner, axis=1) for x in (low, high))
        for node in range(1, inner):
            c = self.column[:, node]
            v = self.value[:, node] = rng.uniform(lows[at, node, c], highs[at, node, c])
            for child in (2 * node, 2 * node + 1):
                lows[:, child], highs[:, child] = lows[:, node], highs[:, node]
            highs[at, 2 * node, c] = lows[at, 2 * node + 1, c] = v

    @staticmethod
    def _expected(n: np.ndarray) -> np.ndarray:
        """Mean path length of an unsuccessful search among n values."""
        n = np.asarray(n, dtype=float)
        more = np.maximum(n, 2.0)
        return np.where(n > 2, 2 * (np.log(more - 1) + 0.5772156649) - 2 * (more - 1) / more, np.clip(n - 1, 0, 1))

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row in each tree, numbered from 0."""
        out, at = np.zeros((len(self.column), len(rows)), dtype=np.int64), np.arange(len(rows))
        for leaf, column, value in zip(out, self.column, self.value):
            node = np.ones(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + (rows[at, column[node]] >= value[node])
            leaf[:] = node - len(column)
        return out

    def fit(self, counts: np.ndarray) -> None:
        """Learn path lengths from the number of ordinary rows in each leaf of each tree."""
        share = self.sample * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        self.length = self.depth + self._expected(share)
        for depth in range(self.depth - 1, -1, -1):
            left = share.reshape(len(share), 2 ** depth, -1).sum(axis=2)
            wide = 2 ** (self.depth - depth)
            ends = np.repeat(left < 2, wide, axis=1)
            self.length = np.where(ends, depth + np.repeat(self._expected(left), wide, axis=1), self.length)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row between 0 and 1; about 0.5 and less is ordinary."""
        total = np.take_along_axis(self.length, self.leaves(rows), axis=1).mean(axis=0)
        return 2 ** (-total / float(self._expected(self.sample)))


def best_threshold(steps: np.ndarray, good: np.ndarray, bad: np.ndarray, keep: float) -> float:
    """Threshold above which documents go, one of the ascending ``steps`` with their numbers of good and bad rows.

    Of the thresholds that keep at least the share ``keep`` of good rows, the one
    with the best balanced accuracy; without rows of both kinds, nothing goes.
    """
    if not good.sum() or not bad.sum():
        return 1.0
    kept_good, gone_bad = np.cumsum(good) / good.sum(), 1 - np.cumsum(bad) / bad.sum()
    value = np.where(kept_good >= keep, kept_good + gone_bad, -1)
    return float(steps[int(np.argmax(value))]) if value.max() > 1 else 1.0


def _fitted(forest: IsolationForest, ordinary: DataFrame) -> IsolationForest:
    """The forest with path lengths from all ``ordinary`` rows of counts."""
    def count(frames):
        held = np.zeros((len(forest.column), forest.column.shape[1]), dtype=np.int64)
        for frame in frames:
            for line, leaf in zip(held, forest.leaves(features(frame))):
                line += np.bincount(leaf, minlength=len(line))
        tree, leaf = np.nonzero(held)
        yield pd.DataFrame({"tree": tree, "leaf": leaf, "n": held[tree, leaf]})

    found = ordinary.select(COUNTS).mapInPandas(count, "tree long, leaf long, n long") \
        .groupBy("tree", "leaf").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(forest.column.shape)
    counts[found["tree"], found["leaf"]] = found["n"]
    forest.fit(counts)
    return forest


def _calibrated(forest: IsolationForest, judged: DataFrame, keep: float) -> float:
    """The best threshold for all ``judged`` rows, in steps of 1 / STEPS."""
    def place(frames):
        for frame in frames:
            step = np.ceil(forest.score(features(frame)) * STEPS).astype(np.int64)
            yield pd.DataFrame({"step": step, "good": frame["quality"] > 0})

    found = judged.select(*COUNTS, "quality").mapInPandas(place, "step long, good boolean") \
        .groupBy("step").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).orderBy("step").toPandas()
    return best_threshold(found["step"].to_numpy() / STEPS, found["good"].to_numpy(), found["bad"].to_numpy(), keep)


def judge_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  keep: float = 0.99) -> DataFrame:
    """Counts of every document, ``base_failed``, ``anomaly`` and ``kept``.

    ``base_failed``: under 20 words, or more than 30 % of the words in repeated
    windows of 8. Other documents are kept unless their anomaly score exceeds a
    threshold calibrated on ``labels`` (``key``, quality 0/1), which spares at
    least the share ``keep`` of rows labelled good. All rows labelled good fit the
    forest (all documents if none is), and all labelled ones the threshold; its splits
    range over all documents, and every document is scored. Null texts count as empty and fail; without labels nothing but the
    base rules decides. Repeated rows stay repeated.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "rule-counts")
    rule_counts(docs, key, text).write.parquet(path)
    counts = spark.read.parquet(path)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counts = counts.withColumn("base_failed", failed)
    passed = counts.filter(~F.col("base_failed"))

    # Scales only grow with their rates, so the range of the rates gives that of the features.
    rates = _rates(passed, passed["n_words"])
    n, *ends = passed.agg(F.count("*"), *map(F.min, rates), *map(F.max, rates)).first()
    judged = passed.join(labels.filter("quality is not null").groupBy(key).agg(F.max("quality").alias("quality")), key)
    forest, limit = None, 1.0
    if n:
        low, high = _scaled(list(np.reshape(ends, (2, -1)).T))
        good = judged.filter("quality > 0")
        forest = _fitted(IsolationForest(TREES, low, high), passed if good.isEmpty() else good)
        limit = _calibrated(forest, judged, keep)

    def decide(frames):
        for frame in frames:
            score = forest.score(features(frame)) if forest else np.zeros(len(frame))
            frame["kept"] = ~frame["base_failed"] & (score <= limit)
            frame["anomaly"] = score
            yield frame

    kind = docs.schema[key].dataType.simpleString()
    schema = f"{key} {kind}, " + ", ".join(f"{c} long" for c in COUNTS) + \
        ", base_failed boolean, kept boolean, anomaly double"
    return counts.mapInPandas(decide, schema)
