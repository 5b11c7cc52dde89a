"""Boosted trees that are fitted inside one Spark stage.

A learner that starts jobs for every level of every tree spends nearly all its
time on starting them. Here the tasks of one barrier stage hold their rows as
bin numbers, add up gradient histograms with each other after every level, and
come to the same splits, so a fit of a thousand trees is one job. Long fits are
cut into parts, each of which goes on from the trees written by the last one;
a lost executor costs one part at most.

Rows that a fit must not learn from travel along and are scored after every
stage asked for. So one fit gives held-out scores for many numbers of rounds.

While one task holds all rows, the cores of its executor share the features when
they add up gradients, and the nodes when they look for splits.
"""

from __future__ import annotations

import base64
import math
import multiprocessing
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from mmap import mmap
from multiprocessing.connection import Connection

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext
from pyspark.resource import ResourceProfile, ResourceProfileBuilder, TaskResourceRequests
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.functions.columns import qcol
from riskforge.ml.matrix import FILL, ModelMatrix
from riskforge.operators import splits
from riskforge.session import cut_lineage, in_parallel, scratch_path

#: Cells (rows times features) that one task holds, at about half a byte each. Tasks wait a second for every exchange,
#: and there is one a level, so a fit is spread only when its rows would fill a task.
CELLS_PER_TASK = 400_000_000
#: Trees that one job adds at most; what a lost executor can cost.
ROUNDS_PER_JOB = 600
#: Fits submitted at once.
PARALLEL_FITS = 12
BINS = 32
_MESSAGE_BYTES = 16 << 20
#: Nodes whose splits are compared at a time, so that their sums stay in a processor's cache.
_NODES = 8
#: Cells (rows times features) that are worth a processor core of their own.
_CELLS_PER_CORE = 1_000_000
_TREES = "feature array<int>, threshold array<double>, child array<int>, value array<double>, gain array<double>"


@dataclass(frozen=True)
class Settings:
    """Parameters of a fit. ``feature_share`` is drawn anew for each tree; ``columns`` are those it may use."""
    rounds: int = 100
    learning_rate: float = 0.1
    max_depth: int = 5
    feature_share: float = 1.0
    seed: int = 1
    l2: float = 1.0
    #: Least sum of p * (1 - p) over the rows on either side of a split.
    min_weight: float = 1.0
    columns: tuple[int, ...] | None = None


@dataclass
class Trees:
    """A fitted sum of trees. Each is a list of nodes; ``child`` is the left one's place, 0 at a leaf."""
    base: float
    trees: list[dict] = field(default_factory=list)

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for rows of feature values."""
        out = np.full(len(rows), self.base)
        if not self.trees:
            return out
        sizes = np.array([len(t["child"]) for t in self.trees])
        roots = np.cumsum(sizes) - sizes
        feature, threshold, child, value = (np.concatenate([t[k] for t in self.trees])
                                            for k in ("feature", "threshold", "child", "value"))
        inner = child > 0
        child = np.where(inner, child + np.repeat(roots, sizes), 0)
        step = max(1, (1 << 21) // len(roots))
        for i in range(0, len(rows), step):
            part = rows[i:i + step]
            at, row = np.tile(roots, (len(part), 1)), np.arange(len(part))[:, None]
            while (go := inner[at]).any():
                right = part[row, feature[at]] > threshold[at]
                at = np.where(go, child[at] + right, at)
            out[i:i + step] += value[at].sum(axis=1)
        return out

    def gains(self, features: int) -> np.ndarray:
        """Sum over all trees of the loss that splits on each feature have saved."""
        out = np.zeros(features)
        for tree in self.trees:
            np.add.at(out, tree["feature"], tree["gain"])
        return out


def probability(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


def _total(values: np.ndarray) -> np.ndarray:
    """Sum of the tasks' arrays, the same in every task."""
    context = BarrierTaskContext.get()
    tasks = len(context.getTaskInfos())
    if tasks == 1:
        return values
    flat, out = values.ravel(), np.zeros(values.size)
    step = max(1, _MESSAGE_BYTES // 8 // tasks)
    for i in range(0, len(flat), step):
        for message in context.allGather(base64.b64encode(flat[i:i + step].tobytes()).decode()):
            out[i:i + step] += np.frombuffer(base64.b64decode(message))
    return out.reshape(values.shape)


class _Codes:
    """Features of few bins share one byte a row: a histogram of the codes holds those of all features in them."""

    def __init__(self, widths: np.ndarray):
        self.widths, self.members = widths, []
        self.group, self.stride = np.full(len(widths), -1), np.ones(len(widths), dtype=np.int64)
        sizes: list[int] = []
        for column in np.argsort(-widths, kind="stable"):
            width = int(widths[column])
            if width < 2:
                break
            at = next((i for i, size in enumerate(sizes) if size * width <= 256), len(sizes))
            if at == len(sizes):
                sizes.append(1)
                self.members.append([])
            self.group[column], self.stride[column] = at, sizes[at]
            self.members[at].append(int(column))
            sizes[at] *= width
        self.sizes = np.array(sizes, dtype=np.int64)

    def pack(self, bins: np.ndarray) -> np.ndarray:
        """Codes of rows of bins, one line per group of features."""
        out = np.zeros((len(self.members), len(bins)), dtype=np.uint8)
        for line, members in zip(out, self.members):
            for column in members:
                line += bins[:, column] * np.uint8(self.stride[column])
        return out

    def values(self, codes: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
        """Rows of feature values that lie in the same bins: the upper end of each."""
        out = np.full((codes.shape[1], len(cuts)), np.inf)
        for line, members in zip(codes, self.members):
            for column in members:
                out[:, column] = np.append(cuts[column], np.inf)[line // self.stride[column] % self.widths[column]]
        return out

    def bins(self, codes: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """The bin of one feature for each of the rows."""
        return codes[self.group[columns], rows] // self.stride[columns] % self.widths[columns]


@dataclass
class _Team:
    """Processes of one task that grow the same trees in step, and fill parts of the same arrays."""
    memory: mmap
    size: int = 1
    rank: int = 0
    others: Sequence[Connection] = ()

    def array(self, shape: tuple[int, ...], dtype: type, start: int = 0) -> np.ndarray:
        """An array that all processes see, ``start`` bytes into their memory."""
        return np.frombuffer(self.memory, dtype, math.prod(shape), start).reshape(shape)

    def wait(self) -> None:
        """Until all processes are here."""
        if self.rank:
            self.others[0].send_bytes(b".")
            self.others[0].recv_bytes()
            return
        for other in self.others:
            other.recv_bytes()
        for other in self.others:
            other.send_bytes(b".")


def _in_team(size: int, memory: mmap, steps: Callable[[_Team], Iterator]) -> Iterator:
    """What ``steps`` yields, while ``size - 1`` copies of this process go through the same steps."""
    fork = multiprocessing.get_context("fork")
    pipes = [fork.Pipe() for _ in range(size - 1)]

    def follow(rank: int) -> None:
        # Only this process's own end stays open, so it ends when the first process does.
        for i, (ours, theirs) in enumerate(pipes, start=1):
            ours.close()
            if i != rank:
                theirs.close()
        with suppress(EOFError, BrokenPipeError, ConnectionResetError):
            for _ in steps(_Team(memory, size, rank, [pipes[rank - 1][1]])):
                pass

    copies = [fork.Process(target=follow, args=(rank,), daemon=True) for rank in range(1, size)]
    try:
        for copy in copies:
            copy.start()
        for _, theirs in pipes:
            theirs.close()
        yield from steps(_Team(memory, size, 0, [ours for ours, _ in pipes]))
    finally:
        for ours, _ in pipes:
            ours.close()
        for copy in copies:
            copy.join()


def _shared_memory(settings: Settings, packing: _Codes, rows: int) -> mmap:
    """Room for the best splits of a level, and for the sums of half its nodes; nodes below a weight aren't split."""
    nodes = int(min(2 ** max(settings.max_depth, 1), rows + 2))
    return mmap(-1, 40 * nodes + 16 * (nodes // 2 + 1) * int(packing.widths.sum() + 1))


def sums_by_bin(codes: np.ndarray, packing: _Codes, slot: np.ndarray, columns: np.ndarray, first: np.ndarray,
                weights: np.ndarray, out: np.ndarray, groups: Iterable[int]) -> None:
    """Fill ``out`` with the sums of both weights for each slot and bin, over the rows that have a slot.

    Only the bins of ``columns`` that are in ``groups`` are filled; ``first`` is where each column's start."""
    slots = len(out)
    rows = np.flatnonzero((slot >= 0) & weights.any(axis=0))
    rows = rows[np.argsort(slot[rows].astype(np.int16), kind="stable")] if slots > 1 else rows
    # Both weights are one complex number, so that one pass over the rows adds up both.
    own, known = slot[rows] * 256, weights[0, rows] + 1j * weights[1, rows]
    at, place = np.empty(len(rows), dtype=np.int64), dict(zip(columns.tolist(), first.tolist()))
    for group in groups:
        at[:] = codes[group].take(rows)
        at += own
        sums = np.zeros(slots * 256, dtype=complex)
        np.add.at(sums, at, known)
        sums = sums.reshape(slots, 256)[:, :packing.sizes[group]]
        # Members lie from the greatest stride to the least; what is left of them has the bins of the others.
        for column in reversed(packing.members[group]):
            bins, stride = int(packing.widths[column]), int(packing.stride[column])
            sums = sums.reshape(slots, bins, stride)
            if column in place:
                np.add.reduce(sums, axis=2, out=out[:, place[column]:place[column] + bins])
            sums = np.add.reduce(sums, axis=1)


def best_splits(own: np.ndarray, total: np.ndarray, first: np.ndarray, widths: np.ndarray, settings: Settings) -> np.ndarray:
    """For each node its best split: last bin on the left, loss saved, and both sums on the left."""
    s, whole = settings, total[:, :, None]
    left = np.cumsum(own, axis=2)
    left -= np.repeat((left - own)[:, :, first], widths, axis=2)
    right = whole - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[0]**2 / (left[1] + s.l2) + right[0]**2 / (right[1] + s.l2)
    gain[(left[1] < s.min_weight) | (right[1] < s.min_weight)] = 0
    gain[:, first + widths - 1] = 0
    best, node = gain.argmax(axis=1), np.arange(len(gain))
    return np.stack([best, gain[node, best] - whole[0, :, 0]**2 / (whole[1, :, 0] + s.l2), *left[:, node, best]])


class _Grower:
    """Grows trees over one task's rows, in step with the other tasks."""

    def __init__(self, codes: np.ndarray, packing: _Codes, cuts: list[np.ndarray], settings: Settings,
                 total: int, team: _Team):
        self.codes, self.packing, self.cuts, self.settings, self.team = codes, packing, cuts, settings, team
        # The finest grid on which sums over all ``total`` rows are exact.
        self.grid = 2.0 ** (52 - total.bit_length())
        allowed = np.arange(len(cuts)) if settings.columns is None else np.array(settings.columns, dtype=np.int64)
        self.usable = allowed[packing.widths[allowed] > 1]

    def _histograms(self, slot: np.ndarray, slots: int, columns: np.ndarray, first: np.ndarray, width: int,
                    weights: np.ndarray) -> np.ndarray:
        """Sums of both gradients for each slot and bin, over the rows that have a slot."""
        out, groups = self.team.array((slots, width), complex), np.unique(self.packing.group[columns])
        sums_by_bin(self.codes, self.packing, slot, columns, first, weights, out, groups[self.team.rank::self.team.size])
        self.team.wait()
        return _total(np.stack([out.real, out.imag]))

    def _best_splits(self, seen: np.ndarray, total: np.ndarray, first: np.ndarray, widths: np.ndarray) -> np.ndarray:
        """For each node its best split: last bin on the left, loss saved, and both sums on the left."""
        s, nodes, team = self.settings, seen.shape[1], self.team
        # At the end of the memory, apart from the nodes' sums, so neither is overwritten before all have read it.
        out = team.array((4, nodes), np.float64, len(team.memory) // 8 * 8 - 32 * nodes)
        end = nodes * (team.rank + 1) // team.size
        for start in range(nodes * team.rank // team.size, end, _NODES):
            some = slice(start, min(start + _NODES, end))
            out[:, some] = best_splits(seen[:, some], total[:, some], first, widths, s)
        team.wait()
        return out.copy()

    def grow(self, number: int, weights: np.ndarray) -> tuple[dict, np.ndarray]:
        """One tree for the rows' first and second derivatives, and what it adds to their margins."""
        s, n = self.settings, weights.shape[1]
        # On this grid sums are exact, so neither their order nor the number of tasks changes a split.
        weights = np.round(weights * self.grid) / self.grid
        rng = np.random.default_rng((s.seed, number))
        share = max(1, round(s.feature_share * len(self.usable))) if len(self.usable) else 0
        columns = np.sort(rng.choice(self.usable, share, replace=False)) if share else self.usable
        widths = self.packing.widths[columns]
        first, width = np.cumsum(widths) - widths, int(widths.sum())
        owner = np.repeat(np.arange(len(columns)), widths)

        tree = {"feature": [0], "threshold": [0.0], "child": [0], "value": [0.0], "gain": [0.0]}
        node, added, places = np.zeros(n, dtype=np.int64), np.zeros(n), np.zeros(1, dtype=np.int64)
        sums = _total(weights.sum(axis=1))[:, None]
        parents = None
        for depth in range(s.max_depth + 1):
            split = np.zeros(len(places), dtype=bool)
            # Both sides of a split need the least weight, so lighter nodes are leaves.
            able = sums[1] >= 2 * s.min_weight
            if depth < s.max_depth and width and able.any():
                if parents is None:
                    seen = self._histograms(node, 1, columns, first, width, weights)
                else:
                    # The lighter child is counted, and the other is what remains of their parent.
                    pairs = np.flatnonzero(able.reshape(-1, 2).any(axis=1))
                    light = 2 * pairs + (sums[1, 2 * pairs + 1] < sums[1, 2 * pairs])
                    slots = np.full(len(places) + 1, -1)
                    slots[light] = np.arange(len(pairs))
                    counted = self._histograms(slots[node], len(pairs), columns, first, width, weights)
                    seen = np.empty((2, len(places), width))
                    seen[:, light], seen[:, light ^ 1] = counted, parents[:, pairs] - counted
                    seen = seen[:, able]
                best, saved, *low = self._best_splits(seen, sums[:, able], first, widths)
                good = np.flatnonzero(saved > 1e-9)
                split[np.flatnonzero(able)[good]] = True
            value = -s.learning_rate * sums[0] / (sums[1] + s.l2)
            for at, v in zip(places[~split], value[~split]):
                tree["value"][at] = float(v)
            live = np.flatnonzero(node >= 0)
            ended = live[~split[node[live]]]
            added[ended] = value[node[ended]]
            node[ended] = -1
            if not split.any():
                break
            best, saved, low, parents = best[good].astype(np.int64), saved[good], np.stack(low)[:, good], seen[:, good]
            column, cut = columns[owner[best]], best - first[owner[best]]
            size = len(tree["child"])
            for i, (at, c, b) in enumerate(zip(places[split], column, cut)):
                tree["feature"][at], tree["threshold"][at] = int(c), float(self.cuts[c][b])
                tree["child"][at], tree["gain"][at] = size + 2 * i, float(saved[i])
            for values in tree.values():
                values.extend([0] * 2 * len(good))
            order = np.cumsum(split) - 1
            live = np.flatnonzero(node >= 0)
            own = order[node[live]]
            node[live] = 2 * own + (self.packing.bins(self.codes, live, column[own]) > cut[own])
            places = size + np.arange(2 * len(good))
            sums = np.stack([low, sums[:, split] - low], axis=2).reshape(2, -1)
        return {k: np.array(v, dtype=np.int32 if k in ("feature", "child") else np.float64) for k, v in tree.items()}, added


@dataclass
class Rows:
    """Labelled rows (key, label, fold, features as an array), kept on shared storage, and the bins of every feature.

    ``coded`` has the same rows with the codes of their bins, a twentieth of the size, for every fit to read."""
    data: DataFrame
    coded: DataFrame
    features: list[str]
    cuts: list[np.ndarray]
    tasks: int
    count: int


def feature_array(features: Sequence[str]) -> Column:
    """The features of a row as one array, missing ones filled as in training."""
    return F.array(*(F.coalesce(qcol(c).cast("double"), F.lit(FILL)) for c in features))


def prepare(matrix: ModelMatrix, k: int = 3, seed: int = 1) -> Rows:
    """Labelled rows of a matrix with ``k`` class-balanced folds. Bins end at quantiles of each feature."""
    labelled = cut_lineage(matrix.labelled().select(
        F.col(matrix.key).alias("key"), F.col(matrix.label).cast("double").alias("label"),
        feature_array(matrix.features).alias("features")))
    data = cut_lineage(splits.stratified_folds(labelled, "key", "label", k, seed).select("key", "label", "fold", "features"))
    shares = F.array(*map(F.lit, np.linspace(0, 1, BINS + 1).tolist()))
    found = (data.select(F.posexplode("features").alias("place", "value")).groupBy("place")
             .agg(F.percentile_approx("value", shares, 10_000).alias("ends")).collect())
    cuts = [np.zeros(0)] * len(matrix.features)
    for row in found:
        cuts[row["place"]] = np.unique(row["ends"])[:-1]
    count = data.count()
    return Rows(data, cut_lineage(encode(data, cuts)), matrix.features, cuts,
                task_count(count, len(matrix.features), data.sparkSession.sparkContext.defaultParallelism), count)


def _packing(cuts: list[np.ndarray]) -> _Codes:
    return _Codes(np.array([len(c) + 1 for c in cuts], dtype=np.int64))


def encode(data: DataFrame, cuts: list[np.ndarray]) -> DataFrame:
    """Rows with the codes of their bins instead of their features."""
    packing = _packing(cuts)

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            bins = np.zeros(values.shape, dtype=np.uint8)
            for column, ends in enumerate(cuts):
                bins[:, column] = np.searchsorted(ends, values[:, column])
            codes = [row.tobytes() for row in np.ascontiguousarray(packing.pack(bins).T)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("key", "label", "fold")), pa.array(codes, pa.binary())],
                                             names=["key", "label", "fold", "codes"])

    return data.mapInArrow(code, "key long, label double, fold int, codes binary")


def task_count(rows: int, features: int, most: int) -> int:
    """Tasks that share the rows of a fit: as few as hold them."""
    return max(1, min(-(-rows * features // CELLS_PER_TASK), most))


@dataclass
class Fit:
    """Fitted trees, and the scores of all rows after each stage: stage, key, label, fold, score."""
    trees: Trees
    scores: DataFrame


def fit(rows: Rows, settings: Settings, held_out: int | None = None, stages: Sequence[int] = (),
        start: Trees | None = None, cores: int = 1) -> Fit:
    """Fit trees to all rows but those of fold ``held_out``, going on from ``start`` if given.

    ``stages`` are the numbers of rounds after which rows are scored; the last round always is one.
    ``cores`` of one executor share the features if one task holds all rows.
    """
    spark, trees, path = rows.data.sparkSession, start, scratch_path(rows.data.sparkSession, "boosting")
    wanted = sorted({s for s in stages if s < settings.rounds} | {settings.rounds})
    done = len(start.trees) if start else 0
    while done < settings.rounds or trees is None:
        until = min(settings.rounds, done + ROUNDS_PER_JOB)
        part = f"{path}/rounds={until}"
        _grow_part(rows, settings, held_out, [s for s in wanted if done < s <= until], trees, until, cores).write.parquet(part)
        grown = spark.read.parquet(part).filter("tree is not null").orderBy("tree").toArrow().to_pylist()
        fresh = [{k: np.array(t[k]) for k in ("feature", "threshold", "child", "value", "gain")} for t in grown if t["tree"] >= 0]
        trees = Trees(grown[0]["score"], (trees.trees if trees else []) + fresh)
        done = until
    scores = spark.read.parquet(path).filter("tree is null").select("stage", "key", "label", "fold", "score")
    return Fit(trees, scores)


def _grow_part(rows: Rows, settings: Settings, held_out: int | None, stages: list[int], start: Trees | None,
               until: int, cores: int) -> DataFrame:
    """One barrier stage that adds trees up to ``until``: scores of rows, and from one task the trees and their base."""
    cuts, cores = rows.cuts, cores if rows.tasks == 1 else 1
    packing = _packing(cuts)

    def grow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, labels, folds, codes, margins = [], [], [], [], []
        for batch in batches:
            codes.append(np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(batch.num_rows, -1).T
                         if packing.members else np.zeros((0, batch.num_rows), np.uint8))
            if start:
                margins.append(start.margins(packing.values(codes[-1], cuts)))
            for held, name in ((keys, "key"), (labels, "label"), (folds, "fold")):
                held.append(batch.column(name).to_numpy(zero_copy_only=False))
        n = sum(map(len, keys))
        label, fold = (np.concatenate([np.zeros(0), *x]) for x in (labels, folds))
        used = np.ones(n, dtype=bool) if held_out is None else fold != held_out
        positive, total = _total(np.array([label[used].sum(), used.sum()], dtype=np.float64))
        share = min(max(positive / max(total, 1), 1e-6), 1 - 1e-6)
        base = start.base if start else float(np.log(share / (1 - share)))
        margin = np.concatenate([np.zeros(0), *margins]) if start else np.full(n, base)
        codes = np.concatenate([np.zeros((len(packing.members), 0), np.uint8), *codes], axis=1)

        def steps(team: _Team) -> Iterator[tuple[int, dict]]:
            grower = _Grower(codes, packing, cuts, settings, int(total), team)
            for number in range(len(start.trees) if start else 0, until):
                p = probability(margin)
                tree, added = grower.grow(number, np.stack([(p - label) * used, p * (1 - p) * used]))
                np.add(margin, added, out=margin)
                yield number, tree

        first = BarrierTaskContext.get().partitionId() == 0
        schema = pa.schema([("stage", pa.int32()), ("key", pa.int64()), ("label", pa.float64()), ("fold", pa.int32()),
                            ("score", pa.float64()), ("tree", pa.int32()), ("feature", pa.list_(pa.int32())),
                            ("threshold", pa.list_(pa.float64())), ("child", pa.list_(pa.int32())),
                            ("value", pa.list_(pa.float64())), ("gain", pa.list_(pa.float64()))])
        if first:
            yield pa.RecordBatch.from_pylist([{"tree": -1, "score": base}], schema)
        for number, tree in _in_team(cores, _shared_memory(settings, packing, n), steps):
            if first:
                yield pa.RecordBatch.from_pylist([{"tree": number, **tree}], schema)
            if number + 1 in stages and n:
                columns = [np.full(n, number + 1, np.int32), np.concatenate(keys), label, fold.astype(np.int32), probability(margin)]
                known = [pa.array(c) for c in columns]
                yield pa.RecordBatch.from_arrays(known + [pa.nulls(n, f.type) for f in list(schema)[5:]], schema=schema)

    return rows.coded.repartition(rows.tasks).mapInArrow(
        grow, f"stage int, key long, label double, fold int, score double, tree int, {_TREES}", barrier=True,
        profile=_cores_profile(rows.data.sparkSession, cores))


def _executor_cores(spark: SparkSession) -> int:
    """Cores of one executor."""
    sc = spark.sparkContext
    if known := sc.getConf().get("spark.executor.cores"):
        return int(known)
    # The driver is among them, alone if the session is local.
    return max(1, sc.defaultParallelism // max(1, len(sc._jsc.sc().statusTracker().getExecutorInfos()) - 1))


def _cores_profile(spark: SparkSession, cores: int) -> ResourceProfile | None:
    """Asks for ``cores`` for a task; local sessions can't, and new executors would be started if their number changes."""
    sc = spark.sparkContext
    local = sc.master.startswith("local") and not sc.master.startswith("local-cluster")
    if cores == 1 or local or sc.getConf().get("spark.dynamicAllocation.enabled", "false") == "true":
        return None
    return ResourceProfileBuilder().require(TaskResourceRequests().cpus(cores)).build


def fit_all(rows: Rows, fits: Sequence[tuple[Settings, int | None, Sequence[int]]]) -> list[Fit]:
    """Fits side by side, each given by its settings, held-out fold and stages.

    The longest start first, and cores are dealt by the work of each."""
    spark = rows.data.sparkSession
    work = [s.rounds * s.max_depth * s.feature_share * len(rows.features if s.columns is None else s.columns) for s, _, _ in fits]
    most = min(_executor_cores(spark), max(1, rows.count * len(rows.features) // _CELLS_PER_CORE))
    cores = [min(most, max(1, int(spark.sparkContext.defaultParallelism * w / max(sum(work), 1)))) for w in work]
    order = sorted(range(len(fits)), key=lambda i: -work[i])
    done = in_parallel([lambda i=i: fit(rows, *fits[i], cores=cores[i]) for i in order], PARALLEL_FITS)
    return [f for _, f in sorted(zip(order, done), key=lambda x: x[0])]


@dataclass
class Vote:
    """Mean probability of several fitted members, with the features that they take."""
    features: list[str]
    members: list[Trees]

    def score(self, table: DataFrame, key: str, out: str = "TARGET") -> DataFrame:
        """``key`` and the probability of class 1 for every row with the features; missing ones are filled."""
        members = table.sparkSession.sparkContext.broadcast(self.members)

        @F.arrow_udf("double")
        def vote(column: pa.Array) -> pa.Array:
            rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
            return pa.array(np.mean([probability(m.margins(rows)) for m in members.value], axis=0))

        return table.select(key, vote(feature_array(self.features)).alias(out))

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(i, -1, m.base, None, None, None, None, None) for i, m in enumerate(self.members)]
        rows += [(i, j, None, *(t[k].tolist() for k in ("feature", "threshold", "child", "value", "gain")))
                 for i, m in enumerate(self.members) for j, t in enumerate(m.trees)]
        spark.createDataFrame(rows, f"member int, tree int, base double, {_TREES}").write.mode("overwrite").parquet(f"{path}/trees")
        spark.createDataFrame(list(enumerate(self.features)), "place int, feature string").write.mode("overwrite") \
            .parquet(f"{path}/features")

    @staticmethod
    def load(spark: SparkSession, path: str) -> Vote:
        features = [r["feature"] for r in spark.read.parquet(f"{path}/features").orderBy("place").collect()]
        members: list[Trees] = []
        for row in spark.read.parquet(f"{path}/trees").orderBy("member", "tree").toArrow().to_pylist():
            if row["tree"] < 0:
                members.append(Trees(row["base"]))
            else:
                members[-1].trees.append({k: np.array(row[k]) for k in ("feature", "threshold", "child", "value", "gain")})
        return Vote(features, members)


def with_columns(settings: Settings, columns: Iterable[int]) -> Settings:
    """``settings`` for a fit that may use only these features of the same rows."""
    return replace(settings, columns=tuple(sorted(columns)))
