"""Cut out passages that occur more than once in a corpus.

A passage is repeated if 200 bytes of it also start anywhere else. Suffixes
are sorted into buckets by their first bytes, and buckets are refined by the
identifiers of buckets at later offsets until they tell 200 bytes apart.
Identifiers are fingerprints, so a bucket has the same name in every task.

Refining every suffix would multiply the corpus. Of all 40-byte strings in a
window of 200 bytes, the one with the least hash is its seed, so equal windows
have equal seeds, about one every 80 bytes. Only buckets of seeds with more than
one member are refined. Neighbouring windows with one seed form a run; equal
runs are settled at once, and only differing runs of a bucket are compared
window by window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskforge.llm.bytetext import layout, mix, prefix_hash, slices, span_hash
from riskforge.session import scratch_path

WINDOW = 200
SEED = 40
#: Differing runs in a bucket beyond which it is refined through a shuffle of its windows.
CROWD = 4096
_NEAR = WINDOW - SEED + 1


def seed_runs(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Seeds of all windows: their hash, row and place, and the first and last window that they stand for."""
    if len(text) < WINDOW:
        return tuple(np.zeros(0, dtype=t) for t in (np.uint64, np.int64, np.int64, np.int64, np.int64))
    prefixes = prefix_hash(text)
    at = np.arange(len(text) - SEED + 1)
    grams = span_hash(prefixes, at, at + SEED)
    # The place in the low bits makes the first of equal hashes the least.
    ranked = np.full(-(-len(grams) // _NEAR) * _NEAR, 2**64 - 1, dtype=np.uint64)
    ranked[:len(grams)] = (grams >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    table = ranked.reshape(-1, _NEAR)
    until = np.minimum.accumulate(table, axis=1).ravel()
    since = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(text) - WINDOW + 1
    seed = (np.minimum(since[:windows], until[_NEAR - 1:_NEAR - 1 + windows]) & np.uint64(0xFFFFFFFF)).astype(np.int64)

    inside = np.zeros(len(text) + 1, dtype=np.int32)
    full = np.flatnonzero(np.diff(offsets) >= WINDOW)
    inside[offsets[full]] += 1
    inside[offsets[full + 1] - WINDOW + 1] -= 1
    valid = np.flatnonzero(np.cumsum(inside)[:windows])
    seed = seed[valid]
    change = np.flatnonzero(np.diff(seed, prepend=-1))
    last = valid[np.append(change[1:], len(valid)) - 1] if len(valid) else valid
    place, first = seed[change], valid[change]
    return grams[place], np.searchsorted(offsets, place, "right") - 1, place, first, last


def repeated_runs(rows: Iterable[tuple[int, int, int, int]]) -> Iterator[tuple[int, int, int, bool]]:
    """Members of buckets with more than one, from rows (bucket, run, text, at) in this order.

    Yields (bucket, text, at, whole). ``whole`` runs occur twice or more. If a
    bucket has differing runs, one member of each also comes with ``whole`` false,
    to be compared. Only the latest member is held, however large a bucket is.
    """
    bucket = run = last = first = waiting = None
    twice = False
    for b, r, text, at in rows:
        member = (text, at)
        if b != bucket:
            bucket, run, first, waiting, twice = b, r, member, member, False
        elif r != run:
            if waiting:
                yield (b, *waiting, False)
            yield (b, *member, False)
            run, first, waiting, twice = r, member, None, False
        elif member != last:  # else it is a copy of the same document
            if not twice:
                yield (b, *first, True)
            yield (b, *member, True)
            twice = True
        last = member


def window_buckets(text: np.ndarray) -> np.ndarray:
    """Bucket of the 200 bytes from each place on, refined from 25 by buckets of later offsets."""
    at = np.arange(len(text) - 24)
    ids = span_hash(prefix_hash(text), at, at + 25)
    for later in (25, 50, 100):
        ids = mix(ids[:-later] * np.uint64(0x9E3779B97F4A7C15) + ids[later:])
    return ids


def compare_runs(buckets: np.ndarray, lefts: np.ndarray, spans: list[bytes]) -> tuple[np.ndarray, ...]:
    """Repeated windows of runs: the run's number, first byte and end, neighbouring windows joined.

    Equal windows of a bucket stand at the same distance from the seed, ``lefts`` bytes into each span.
    """
    text = np.frombuffer(b"".join(spans), dtype=np.uint8)
    sizes = np.array([len(x) for x in spans])
    starts = np.cumsum(sizes) - sizes
    counts = sizes - WINDOW + 1
    run = np.repeat(np.arange(len(spans)), counts)
    place = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    ids = window_buckets(text)[starts[run] + place]
    ids = ids + mix(buckets.astype(np.uint64)[run] + (lefts[run] - place).astype(np.uint64))
    order = np.argsort(ids, kind="stable")
    same = ids[order[1:]] == ids[order[:-1]]
    repeated = np.zeros(len(ids) + 2, dtype=bool)
    repeated[1 + order[1:]] |= same
    repeated[1 + order[:-1]] |= same
    edge = np.append(True, np.append(run[1:] != run[:-1], True))
    begin = np.flatnonzero(repeated[1:-1] & (edge[:-1] | ~repeated[:-2]))
    end = np.flatnonzero(repeated[1:-1] & (edge[1:] | ~repeated[2:]))
    return run[begin], place[begin], place[end] + WINDOW


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, list[tuple[int, int]]]:
    """What is left of a text without the spans, and the spans joined where they touch."""
    joined: list[list[int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(end, joined[-1][1])
        else:
            joined.append([start, end])
    kept, at = [], 0
    for start, end in joined:
        kept.append(text[at:start])
        at = end
    kept.append(text[at:])
    return b"".join(kept), [(a, b) for a, b in joined]


def _pack(place: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Place of the seed in its text, bytes before it in its run, and windows of the run less one."""
    return (place << 16) | ((place - first) << 8) | (last - first)


def first_hash(text: Column) -> Column:
    return F.xxhash64(text)


def text_names(docs: DataFrame, text: str = "text") -> Column:
    """A number for every text that no different text of ``docs`` has.

    Among billions of texts a few pairs share a hash of 64 bits. These hashes,
    which another one tells apart, are found first, and their texts are named by
    the other one. Of n texts about n * n / 2^65 pairs meet, so the list is short.
    """
    first, other = first_hash(F.col(text)), F.xxhash64(F.lit("other"), text)
    shared = docs.filter(F.octet_length(text) >= WINDOW).groupBy(first.alias("name")).agg(
        F.min(other).alias("low"), F.max(other).alias("high")).filter("low <> high").select("name").collect()
    return F.when(first.isin([r["name"] for r in shared]), other).otherwise(first) if shared else first


def repeated_spans(docs: DataFrame, text: str = "text", name: Column | None = None) -> DataFrame:
    """Spans (start and end in UTF-8 bytes) covered by repeated windows, for every text that has any.

    ``text_hash`` is the text's ``name`` (from ``text_names`` unless given); copies
    of a text are repeated from start to end.
    """
    spark = docs.sparkSession
    source = docs.filter(F.octet_length(text) >= WINDOW).select(
        (text_names(docs, text) if name is None else name).alias("text_hash"), F.col(text).alias("text"))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in slices(batches, "text", 1 << 19):
            ids = part.column("text_hash").to_numpy()
            new = [i for i, x in enumerate(ids.tolist()) if not (x in seen or seen.add(x))]
            own, offsets = layout(part.column("text").take(pa.array(new, pa.int64())))
            hashes, rows, place, first, last = seed_runs(own, offsets)
            runs = span_hash(prefix_hash(own), first, last + WINDOW) + (place - first).astype(np.uint64)
            at = _pack(place - offsets[rows], first - offsets[rows], last - offsets[rows])
            # Runs that are equal within the slice are settled here, and one of them stands for all.
            _, one, run, count = np.unique(mix(hashes) + runs, return_index=True, return_inverse=True, return_counts=True)
            settled = np.flatnonzero(count[run] > 1)
            sent, whole = np.append(settled, one), np.arange(len(settled) + len(one)) < len(settled)
            names = ids[new][rows][sent]
            # Settled runs need no bucket any more, so they are dealt evenly.
            hashes = np.where(whole, mix(names.view(np.uint64) + at[sent].astype(np.uint64)), hashes[sent])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(runs.view(np.int64)[sent]), pa.array(names),
                 pa.array(at[sent]), pa.array(whole)], names=["bucket", "run", "text_hash", "at", "whole"])

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, passed = ["bucket", "text_hash", "at", "whole"], []

        def shared():
            for batch in batches:
                passed.append(batch.filter(batch.column("whole")).select(names))
                rest = batch.filter(pc.invert(batch.column("whole")))
                columns = [c.to_numpy() for c in rest.columns[:4]]
                if len(rest):
                    same = columns[0][1:] == columns[0][:-1]
                    some = np.append(True, same) | np.append(same, True)  # the ends may go on in other batches
                    yield from zip(*(c[some].tolist() for c in columns))

        for found in _batches(repeated_runs(shared()), names):
            yield found
            yield from passed
            passed.clear()
        yield from passed

    order = ["bucket", "run", "text_hash", "at"]
    path = scratch_path(spark, "seed-buckets")
    (source.mapInArrow(find, "bucket long, run long, text_hash long, at long, whole boolean")
     .repartition("bucket").sortWithinPartitions(*order)
     .mapInArrow(settle, "bucket long, text_hash long, at long, whole boolean").write.parquet(path))
    members = spark.read.parquet(path)

    differing = members.filter("not whole")
    crowded = differing.groupBy("bucket").count().filter(F.col("count") > CROWD).select("bucket", F.lit(True).alias("crowd"))
    wanted = (differing.join(crowded, "bucket", "left").groupBy("text_hash")
              .agg(F.collect_list(F.struct("bucket", "at", F.coalesce("crowd", F.lit(False)).alias("crowd"))).alias("runs")))

    def take(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for name, body, runs in zip(batch.column("text_hash").to_pylist(), batch.column("text"),
                                            batch.column("runs")):
                    body = body.as_py().encode()
                    for run in runs.as_py():
                        at = run["at"]
                        left = at >> 8 & 255
                        start = (at >> 16) - left
                        span = body[start:start + (at & 255) + WINDOW]
                        if not run["crowd"]:
                            yield run["bucket"], name, start, left, span
                            continue
                        ids = window_buckets(np.frombuffer(span, dtype=np.uint8))
                        ids = ids + mix(np.uint64(run["bucket"] & (2**64 - 1)) + (left - np.arange(len(ids))).astype(np.uint64))
                        for i, window in enumerate(ids.view(np.int64).tolist()):
                            yield window, name, start + i, 0, None

        yield from _batches(rows(), ["bucket", "text_hash", "start", "left", "span"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            held, last, ended, windows = [], None, None, None
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    if row[:3] == last:
                        continue  # the same row of the table twice
                    if row[4] is None:
                        if windows and windows[0] == row[0]:
                            if windows[3]:
                                yield windows[1], windows[2], windows[2] + WINDOW
                            yield row[1], row[2], row[2] + WINDOW
                        windows = (*row[:3], not (windows and windows[0] == row[0]))
                    else:
                        if len(held) >= 1000 and row[0] != ended:
                            yield from found(held)
                            held = []
                        held.append(row)
                        ended = row[0]
                    last = row[:3]
            yield from found(held)

        def found(held):
            if held:
                buckets, names, starts, lefts, spans = zip(*held)
                for run, start, end in zip(*(x.tolist() for x in compare_runs(np.array(buckets), np.array(lefts), list(spans)))):
                    yield names[run], starts[run] + start, starts[run] + end

        yield from _batches(rows(), ["text_hash", "start", "end"])

    partial = (source.join(wanted, "text_hash").mapInArrow(
        take, "bucket long, text_hash long, start long, left long, span binary")
        .repartition("bucket").sortWithinPartitions("bucket", "text_hash", "start")
        .mapInArrow(compare, "text_hash long, start long, end long"))
    first = F.shiftright("at", 16) - F.shiftright("at", 8).bitwiseAND(F.lit(255))
    whole = members.filter("whole").select(
        "text_hash", first.alias("start"), (first + F.col("at").bitwiseAND(F.lit(255)) + WINDOW).alias("end"))
    copied = source.groupBy("text_hash").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).alias("end")) \
        .filter("n > 1").select("text_hash", F.lit(0).cast("long").alias("start"), F.col("end").cast("long").alias("end"))
    return whole.union(partial).union(copied)


def _batches(rows: Iterable[tuple], names: list[str], most: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of rows as they come."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held)], names=names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held)], names=names)


def cut_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``text`` replaced by n_bytes, n_removed, spans and kept.

    ``spans`` are the removed runs and ``kept`` the remaining bytes, which may
    split a character in two. Every occurrence of a repeated passage goes, the
    first one too. Null counts as empty; texts under 200 bytes stay whole. Other
    columns of ``docs`` stay, unless they have one of these four names.
    """
    new = ["n_bytes", "n_removed", "spans", "kept"]
    others = [c for c in docs.columns if c not in (text, *new)]
    name = text_names(docs, text)
    spans = repeated_spans(docs, text, name).groupBy("text_hash").agg(
        F.collect_list(F.struct("start", "end")).alias("found")).withColumn("spread", F.lit(0))
    # Short and missing texts have no spans; spread over the tasks, they don't meet in one.
    spread = F.when(F.octet_length(text) >= WINDOW, 0).otherwise(1 + F.pmod(F.monotonically_increasing_id(), F.lit(1 << 20)))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            out = []
            for body, found in zip(part.column("text"), part.column("found")):
                body = (body.as_py() or "").encode()
                kept, gone = cut_spans(body, [(x["start"], x["end"]) for x in found.as_py() or ()])
                out.append((len(body), len(body) - len(kept), [{"start": a, "end": b} for a, b in gone], kept))
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [part.column("others"), *(pa.array(c, t) for c, t in zip(
                    zip(*out), (pa.int64(), pa.int64(), spans_type, pa.binary())))], names=["others", *new])

    source = docs.select(F.struct(*others).alias("others"), F.col(text).alias("text"),
                         name.alias("text_hash"), spread.cast("int").alias("spread"))
    schema = StructType(source.select("others").schema.fields + StructType.fromDDL(
        "n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, kept binary").fields)
    return (source.join(spans, ["text_hash", "spread"], "left").select("others", "text", "found")
            .mapInArrow(cut, schema).select("others.*", *new))


def whole_characters(kept: Column) -> Column:
    """Text of remaining bytes, without characters that a cut has split."""
    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return pa.array([None if x is None else x.decode("utf-8", "ignore") for x in column.to_pylist()], pa.string())

    return decode(kept)
