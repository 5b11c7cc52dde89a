"""Nearest rows of a table by Euclidean distance, found through a tree of boxes.

Known rows are dealt into leaves of a k-d tree, and each leaf is described by
the smallest box around its rows. A question first searches its own leaf; the
distance to the k-th row found there bounds the answer, so it then visits only
leaves whose box lies nearer than that. The tree is cut by a bounded sample, but
leaves, boxes and distances are those of all rows.

A box is also skipped if it could improve a distance by a factor of ``slack`` at
most. So every distance is at most ``slack`` times the true one of that rank;
with ``slack`` 1 the answer is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskforge.functions.columns import qcol
from riskforge.session import cut_lineage

#: Known rows in a leaf, as far as the number of leaves allows.
LEAF_ROWS = 8192
#: Leaves at most; their boxes travel to every task.
MOST_LEAVES = 4096
#: Sampled rows for each leaf that decide where the tree is cut.
SAMPLED = 50
#: Questions that one task compares with a leaf.
QUESTIONS = 20_000


def cut_points(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Column and value of every cut of a tree, node ``i`` above nodes ``2i + 1`` and ``2i + 2``.

    A node is cut at the median of the column that spreads most. Equal rows stay together.
    """
    columns, values = np.zeros(2**depth - 1, dtype=np.int64), np.zeros(2**depth - 1)
    parts = {0: sample}
    for node in range(2**depth - 1):
        part = parts.pop(node)
        if len(part):
            columns[node] = np.ptp(part, axis=0).argmax()
            values[node] = np.median(part[:, columns[node]])
        left = part[:, columns[node]] <= values[node]
        parts[2 * node + 1], parts[2 * node + 2] = part[left], part[~left]
    return columns, values


def leaf_of(points: np.ndarray, columns: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Number of the leaf that each point falls into."""
    node = np.zeros(len(points), dtype=np.int64)
    for _ in range(int(np.log2(len(columns) + 1))):
        right = points[np.arange(len(points)), columns[node]] > values[node]
        node = 2 * node + 1 + right
    return node - len(columns)


def nearest_in_leaf(asked: np.ndarray, known: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Question, known row and distance of the ``k`` nearest known rows of every question, ties to smaller ids."""
    found = []
    step = max(1, 4_000_000 // max(1, len(known)))
    for at in range(0, len(asked) if len(known) else 0, step):
        part = asked[at:at + step]
        square = np.zeros((len(part), len(known)))
        for column in range(known.shape[1]):
            square += (part[:, column, None] - known[None, :, column]) ** 2
        distance = np.sqrt(square)
        last = np.partition(distance, min(k, len(known)) - 1, axis=1)[:, min(k, len(known)) - 1]
        row, near = np.nonzero(distance <= last[:, None])
        away = distance[row, near]
        order = np.lexsort((ids[near], away, row))
        row, near, away = row[order], near[order], away[order]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((row[keep] + at, near[keep], away[keep]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.concatenate(x) for x in zip(*found))


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def nearest_rows(asked: DataFrame, known: DataFrame, key: str, features: Sequence[str], k: int = 5,
                 slack: float = 1.0, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """The ``k`` nearest rows of ``known`` for every row of ``asked``.

    Both tables have a bigint ``key`` and the numeric ``features``, without nulls.
    Returns ``key``, ``rank`` from 1, ``neighbour_id`` and ``distance``, ties to
    the smaller id; fewer rows if ``known`` has fewer. Rows without a key take no
    part, and a repeated key counts once. Empty tables give an empty result.
    """
    width = len(features)
    point = F.array(*[qcol(c).cast("double") for c in features])

    def points(df: DataFrame) -> DataFrame:
        return df.where(qcol(key).isNotNull()).select(qcol(key).cast("long").alias("id"), point.alias("point")).dropDuplicates(["id"])

    # Of equal rows only the k with the smallest ids can be among the nearest, so a crowd of them is no burden.
    alike = F.row_number().over(Window.partitionBy("point").orderBy("id"))
    rows = cut_lineage(points(known).withColumn("n", alike).where(F.col("n") <= k).drop("n"))
    asked = cut_lineage(points(asked))
    n = rows.count()
    depth = int(np.ceil(np.log2(min(MOST_LEAVES, max(1, n / leaf_rows)))))
    share = min(1.0, SAMPLED * 2**depth / max(1, n))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30)).select("point") if depth else rows.limit(0)
    tree = cut_points(np.array([r["point"] for r in sample.collect()]).reshape(-1, width), depth)

    @F.arrow_udf("int")
    def leaf(column: pa.Array) -> pa.Array:
        return pa.array(leaf_of(_matrix(column, width), *tree), pa.int32())

    leaves = cut_lineage(rows.withColumn("leaf", leaf("point")))
    ends = [f(F.col("point")[i]).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max)) for i in range(width)]
    boxes = leaves.groupBy("leaf").agg(*ends).collect()
    numbers = np.array([b["leaf"] for b in boxes], dtype=np.int64)
    low, high = (np.array([[b[f"{name}{i}"] for i in range(width)] for b in boxes]).reshape(-1, width) for name in ("low", "high"))

    def search(questions: DataFrame) -> DataFrame:
        """Nearest rows in the leaf that each question (id, point, leaf) names."""
        parts = questions.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / QUESTIONS).cast("int").alias("parts"))
        parts = F.broadcast(parts)  # a row for each of at most MOST_LEAVES leaves
        dealt = questions.join(parts, "leaf").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).drop("parts")
        copies = leaves.join(parts, "leaf").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

        def compare(left: pa.Table, right: pa.Table) -> pa.Table:
            ids, near = left.column("id").to_numpy(), right.column("id").to_numpy()
            row, found, distance = nearest_in_leaf(_matrix(left.column("point"), width), _matrix(right.column("point"), width), near, k)
            return pa.table({"id": ids[row], "neighbour_id": near[found], "distance": distance})

        return dealt.groupBy("leaf", "part").cogroup(copies.groupBy("leaf", "part")).applyInArrow(
            compare, "id long, neighbour_id long, distance double")

    first = cut_lineage(search(asked.withColumn("leaf", leaf("point"))))
    reach = first.groupBy("id").agg(F.when(F.count(F.lit(1)) == k, F.max("distance")).alias("reach"))

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                own = _matrix(batch.column("point"), width)
                bound = batch.column("reach").fill_null(np.inf).to_numpy(zero_copy_only=False)
                square = np.zeros((len(own), len(numbers)))
                for i in range(width):
                    square += np.maximum(np.maximum(low[None, :, i] - own[:, i, None], own[:, i, None] - high[None, :, i]), 0) ** 2
                # A box at the very distance may hold a tie with a smaller id.
                near = np.sqrt(square) * slack <= bound[:, None]
                near &= numbers[None, :] != leaf_of(own, *tree)[:, None]
                row, box = np.nonzero(near)
                taken = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([taken.column("id"), taken.column("point"), pa.array(numbers[box], pa.int32())],
                                                 names=["id", "point", "leaf"])

    found = first
    if len(boxes) > 1:
        more = asked.join(reach, "id", "left").mapInArrow(visit, "id long, point array<double>, leaf int")
        found = first.union(search(cut_lineage(more)))
    best = F.row_number().over(Window.partitionBy("id").orderBy("distance", "neighbour_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select(
        F.col("id").alias(key), F.col("rank").cast("int"), "neighbour_id", "distance")
