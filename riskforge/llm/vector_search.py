"""Exact search for the vectors with the largest inner products.

A score is the sum of parts, one for each group of dimensions, and every group
ranks the vectors in its own way. Three phases with a uniform threshold find the
best sums without ranking all of them (TPUT):

1. Every task reports the heads of its lists, with their whole scores. The k-th
   best of these is a cutoff that no better result can lie below.
2. With the cutoff, tasks gather the entries that reach an equal share of it in
   some list. A vector below its share everywhere can't reach the cutoff.
3. The scores of the gathered entries are resolved in full, and the k best win.

Vectors stay where they are read. Only heads, cutoffs and results travel.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskforge.session import scratch_path

#: Below all scores.
_LOW = -np.iinfo(np.int64).max
#: Size of a component from which on scores might not fit in 64 bits.
_MOST = 2**24
#: Scores computed at once in a task.
_AT_ONCE = 1 << 22


def whole_numbers(column: pa.Array, scale: float, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows of usable vectors and their components, floor(scale * x), filled up with zeros.

    Null vectors and those with a null, non-finite or huge component are left out.
    """
    flat = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    sizes = pc.fill_null(column.value_lengths(), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.append(0, np.cumsum(sizes))
    bad = np.append(0, np.cumsum(~(np.abs(flat) < _MOST)))
    usable = (bad[ends[1:]] == bad[ends[:-1]]) & ~column.is_null().to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=0)) if width is None else width
    row, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(ends[:-1], sizes)
    out, inside = np.zeros((len(sizes), width)), usable[row] & (place < width)
    out[row[inside], place[inside]] = flat[inside]
    return np.flatnonzero(usable), out[usable]


def products(vectors: np.ndarray, queries: np.ndarray, lists: int) -> list[np.ndarray]:
    """Parts of the inner products, exact whole numbers, for each of ``lists`` groups of dimensions."""
    bound = np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * max(1, vectors.shape[1])
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    groups = np.array_split(np.arange(vectors.shape[1]), lists)
    return [(vectors[:, g].astype(kind) @ queries[:, g].astype(kind).T).astype(np.int64) for g in groups]


class Search:
    """A block of queries and what tasks do with it in the phases."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int, lists: int, scale: float):
        order = np.argsort(ids)
        self.ids, self.queries, self.k, self.lists, self.scale = ids[order], queries[order], k, lists, scale

    def _scores(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray]]:
        """Ids of vectors, the parts of their scores, and the scores, a query's own row below all."""
        rows = max(1, _AT_ONCE // len(self.ids))
        for batch in batches:
            for i in range(0, batch.num_rows, rows):
                part = batch.slice(i, rows)
                usable, vectors = whole_numbers(part.column("vector"), self.scale, self.queries.shape[1])
                ids = part.column("key").take(pa.array(usable)).to_numpy()
                parts = products(vectors, self.queries, self.lists)
                total = np.sum(parts, axis=0)
                at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
                own = np.flatnonzero(self.ids[at] == ids)
                total[own, at[own]] = _LOW
                if len(ids):
                    yield ids, parts, total

    def heads(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k best scores of each query among the heads of the lists."""
        best = np.full((self.k, len(self.ids)), _LOW)
        for ids, parts, total in self._scores(batches):
            k = min(self.k + 1, len(ids))  # one more, since a query's own row may be among them
            head = np.sort(np.concatenate([np.argpartition(-p, k - 1, axis=0)[:k] for p in parts]), axis=0)
            score = np.take_along_axis(total, head, axis=0)
            score[1:][head[1:] == head[:-1]] = _LOW
            best = -np.sort(-np.concatenate([best, score]), axis=0)[:self.k]
        query, score = np.tile(np.arange(len(self.ids)), self.k), best.ravel()
        yield pa.RecordBatch.from_arrays([pa.array(x[score > _LOW]) for x in (query, score)], names=["query", "score"])

    def results(self, batches: Iterable[pa.RecordBatch], cutoff: np.ndarray) -> Iterator[pa.RecordBatch]:
        """For each query the k best vectors of the task that reach the cutoff."""
        share = np.where(cutoff == _LOW, _LOW, -(-cutoff // self.lists))
        held = [np.zeros(0, dtype=np.int64)] * 3
        for ids, parts, total in self._scores(batches):
            row, query = np.nonzero(np.any([p >= share for p in parts], axis=0))
            score = total[row, query]
            enough = (score >= cutoff[query]) & (score > _LOW)
            query, key, score = (np.append(a, b[enough]) for a, b in zip(held, (query, ids[row], score)))
            order = np.lexsort((key, -score, query))
            place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
            held = [x[order[place < self.k]] for x in (query, key, score)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (self.ids[held[0]], held[1], held[2])],
                                         names=["query_id", "key", "score"])


def _blocks(queries: DataFrame, scale: float, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and whole-number vectors of the queries, about ``most`` bytes at a time."""
    def block(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        usable, vectors = whole_numbers(pa.array([v for _, v in rows], pa.list_(pa.float64())), scale)
        return np.array([k for k, _ in rows], dtype=np.int64)[usable], vectors

    held, size = [], 0
    for row in queries.toLocalIterator():
        held.append(tuple(row))
        size += 8 * len(row[1])
        if size > most:
            yield block(held)
            held, size = [], 0
    if held:
        yield block(held)


def best_matches(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 5,
                 scale: float = 256, lists: int = 2, block_bytes: int = 8 << 20) -> DataFrame:
    """For each query the ``k`` other vectors with the largest inner product: query_id, rank, ``key``, score.

    Components are floor(``scale`` * x), so scores are exact; equal ones go by
    smaller ``key``. Both tables have whole-number ids in ``key``. Rows without an
    id, null vectors and those with a null or non-finite component take no part,
    nor do those with a component of 2**24 or more after scaling.
    Of rows that repeat a query's id, the one with the smallest vector is the
    query, and none is its match; other repeated rows each count. Missing
    components at the end of a vector count as 0.

    Queries go to the tasks in blocks of ``block_bytes``, each against all vectors.
    """
    spark = vectors.sparkSession
    source = vectors.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"))
    path, written = scratch_path(spark, "matches"), False
    wanted = (queries.filter(F.col(key).isNotNull() & F.col(vector).isNotNull())
              .groupBy(F.col(key).cast("long").alias("key")).agg(F.min(vector).alias("vector")))
    for ids, own in _blocks(wanted, scale, block_bytes):
        if not len(ids):
            continue
        search = spark.sparkContext.broadcast(Search(ids, own, k, lists, scale))
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
        least = (source.mapInArrow(lambda batches: search.value.heads(batches), "query long, score long")
                 .withColumn("place", place).filter(F.col("place") <= k).filter(F.col("place") == k).toArrow())
        cutoff = np.full(len(ids), _LOW)
        cutoff[least.column("query").to_numpy()] = least.column("score").to_numpy()
        limits = spark.sparkContext.broadcast(cutoff)
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "key"))
        (source.mapInArrow(lambda batches: search.value.results(batches, limits.value), "query_id long, key long, score long")
         .withColumn("rank", rank).filter(F.col("rank") <= k).write.mode("append").parquet(path))
        written = True
        limits.destroy()
        search.destroy()
    found = spark.read.parquet(path) if written else spark.createDataFrame([], "query_id long, key long, score long, rank int")
    return found.select("query_id", "rank", F.col("key").alias(key), "score")
