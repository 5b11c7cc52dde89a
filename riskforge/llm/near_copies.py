"""Join documents whose word n-gram sets are alike, by MinHash banding.

Texts with the same words count once. Their MinHash signatures are cut into
bands; texts that agree in a whole band meet in a bucket, where all pairs are
verified on full n-gram sets. A bucket with much text is split into blocks and
every pair of blocks is a task of its own, so no task outgrows its memory.
Pairs never leave their task: it returns link counts, and enough edges to keep
linked texts connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.llm.bytetext import (SEPARATORS, layout, mix, ngram_hash, prefix_hash, row_of, slices, span_hash,
                                    word_spans)
from riskforge.llm.components import connected_components
from riskforge.session import scratch_path

#: Bytes of text in one block of a bucket.
BLOCK_BYTES = 8 << 20


def band_shape(threshold: float, recall: float, most: int = 64) -> tuple[int, int]:
    """Bands and rows a band: the most selective shape of up to ``most`` values that reaches ``recall``.

    A pair at the threshold shares a band of r rows with chance threshold^r.
    """
    shapes = []
    for rows in range(1, 17):
        chance = threshold ** rows
        bands = math.ceil(math.log(1 - recall) / math.log(1 - chance)) if chance < 1 else 1
        if bands * rows <= most:
            shapes.append((bands, rows))
    return shapes[-1]


def ngram_sets(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of all rows, the bounds of each row in them, and a 128-bit digest of its words.

    A text of fewer than ``n`` words has one n-gram, all its words.
    """
    text, offsets = layout(column, lower=True)
    starts, ends, first = word_spans(text, offsets, SEPARATORS)
    words = span_hash(prefix_hash(text), starts, ends)
    rows, count = row_of(first), len(offsets) - 1
    place = (np.arange(len(words)) - first[rows]).astype(np.uint64)
    digest = np.zeros((count, 2), dtype=np.uint64)
    for i, code in enumerate((0x5851F42D4C957F2D, 0x2545F4914F6CDD1D)):
        total = np.concatenate([[np.uint64(0)], np.cumsum(mix(words + place * np.uint64(code)), dtype=np.uint64)])
        digest[:, i] = mix(total[first[1:]] - total[first[:-1]])
    grams = ngram_hash(words, n)
    whole = np.flatnonzero(rows[:len(grams)] == rows[len(rows) - len(grams):])
    grams, gram_rows = grams[whole], rows[whole]
    short = np.flatnonzero((np.diff(first) < n) & (np.diff(first) > 0))
    grams = np.concatenate([grams, digest[short, 0]])
    gram_rows = np.concatenate([gram_rows, short])
    order = np.lexsort((grams, gram_rows))
    grams, gram_rows = grams[order], gram_rows[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (gram_rows[1:] != gram_rows[:-1])
    grams, gram_rows = grams[new], gram_rows[new]
    return grams, np.searchsorted(gram_rows, np.arange(count + 1)), digest


def band_values(grams: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Row x band: hashes of the bands of each row's MinHash signature (0 for rows without words)."""
    rng = np.random.default_rng(11)
    full = np.flatnonzero(np.diff(bounds) > 0)
    out = np.zeros((len(bounds) - 1, bands), dtype=np.uint64)
    for band in range(bands):
        for factor, term in rng.integers(1, 2**63, (rows, 2), dtype=np.uint64):
            least = np.minimum.reduceat(grams * (factor | np.uint64(1)) + term, bounds[full]) if len(full) else 0
            out[full, band] = mix(out[full, band] + least)
    return out


def _binary(values: np.ndarray) -> pa.Array:
    """Rows of an array as binary values."""
    width = values.shape[1] * values.itemsize
    ends = np.arange(len(values) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(values),
                                 [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])


def verify(sets: list[np.ndarray], bands: np.ndarray, blocks: np.ndarray, copies: np.ndarray,
           band: int, threshold: float, across: bool) -> tuple[np.ndarray, np.ndarray]:
    """Links of each member of a bucket, copies counted, and a member that it is connected to.

    Pairs that already met in an earlier band are left to that one. With
    ``across``, only pairs of members from different blocks count.
    """
    n = len(sets)
    sizes = np.array([len(x) for x in sets])
    _, local = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    links, root = np.zeros(n, dtype=np.int64), np.arange(n)
    inside = np.zeros(local.max() + 1, dtype=bool)
    for i in range(n - 1):
        fits = np.minimum(sizes[i], sizes[i + 1:]) >= threshold * np.maximum(sizes[i], sizes[i + 1:])
        fits &= ~(bands[i, :band] == bands[i + 1:, :band]).any(axis=1)
        if across:
            fits &= blocks[i + 1:] != blocks[i]
        if not fits.any():
            continue
        own = local[starts[i]:starts[i] + sizes[i]]
        inside[own] = True
        common = np.add.reduceat(inside[local[starts[i + 1]:]], starts[i + 1:] - starts[i + 1], dtype=np.int64)
        inside[own] = False
        alike = i + 1 + np.flatnonzero(fits & (common >= threshold * (sizes[i] + sizes[i + 1:] - common)))
        if len(alike):
            links[i] += copies[alike].sum()
            links[alike] += copies[i]
            met = np.unique(root[np.append(alike, i)])
            root[np.isin(root, met)] = met[0]
    return links, root


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8,
                n: int = 5, recall: float = 0.99) -> DataFrame:
    """One row per document: ``key``, class_id and n_links.

    ``n_links`` counts the other documents whose sets of ``n`` words in a row
    have a Jaccard similarity of ``threshold`` or more; ``class_id`` is the
    smallest ``key`` among all documents that chains of links reach. Words are
    compared in lower case and without punctuation. Documents without a word
    (null, empty) have no links and their own key as class. Repeated rows are
    copies of each other. At least the share ``recall`` of links at the
    threshold is found, and of closer ones more.
    """
    spark = docs.sparkSession
    bands, rows = band_shape(threshold, recall)
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema[key].dataType.simpleString()

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            grams, bounds, digest = ngram_sets(part.column("text"), n)
            values = band_values(grams, bounds, bands, rows)
            empty = np.diff(bounds) == 0
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array([None if e else d for e, d in zip(empty, _binary(digest).to_pylist())],
                                              pa.binary()),
                 _binary(values), pa.array(np.diff(layout(part.column("text"))[1]))],
                names=["key", "digest", "bands", "size"])

    path = scratch_path(spark, "signatures")
    source.mapInArrow(sign, f"key {kind}, digest binary, bands binary, size long").write.parquet(path)
    signed = spark.read.parquet(path)
    texts = signed.filter("digest is not null").groupBy("digest").agg(
        F.count("*").alias("copies"), F.min("key").alias("first"), F.min("bands").alias("bands"),
        F.max("size").alias("size"))

    met = texts.select("digest", "size", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band"),
                       "bands").withColumn("value", F.expr("substring(bands, 8 * band + 1, 8)")).drop("bands")
    buckets = met.groupBy("band", "value").agg(F.count("*").alias("members"), F.sum("size").alias("bytes")) \
        .filter("members > 1").select("band", "value", F.ceil(F.col("bytes") / BLOCK_BYTES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("digest"), F.greatest("blocks", F.lit(1))).cast("int")
    tasks = (met.join(buckets, ["band", "value"]).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1)))
             .select("digest", F.struct("band", "value", F.least("block", "other").alias("low"),
                                        F.greatest("block", "other").alias("high"), "block").alias("task")))
    wanted = tasks.groupBy("digest").agg(F.collect_list("task").alias("tasks")).join(texts, "digest") \
        .select("digest", "copies", "bands", F.col("first").alias("key"), "tasks")
    sent = (source.join(wanted, source["key"].eqNullSafe(wanted["key"])).drop("key")
            .select("text", "digest", "copies", "bands", F.explode("tasks").alias("task"))
            .select("text", "digest", "copies", "bands", "task.*"))

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, members = None, {}

        def done() -> Iterator[pa.RecordBatch]:
            if len(members) < 2:
                return
            names = list(members)
            sets, values, blocks, copies = zip(*members.values())
            links, root = verify(list(sets), np.stack(values), np.array(blocks), np.array(copies), task[0], threshold,
                                 task[2] != task[3])
            some = np.flatnonzero(links)
            if len(some):
                yield pa.RecordBatch.from_pydict({
                    "a": [names[i] for i in some], "b": [names[root[i]] for i in some], "links": links[some]})

        for part in slices(batches, "text"):
            grams, bounds, digest = ngram_sets(part.column("text"), n)
            found = _binary(digest).to_pylist()
            columns = [part.column(c).to_pylist() for c in ("digest", "copies", "bands", "band", "value", "low",
                                                            "high", "block")]
            for i, (name, copies, values, band, value, low, high, own) in enumerate(zip(*columns)):
                if (band, value, low, high) != task:
                    yield from done()
                    task, members = (band, value, low, high), {}
                if found[i] == name:  # another text may have the same key
                    members[name] = (grams[bounds[i]:bounds[i + 1]], np.frombuffer(values, np.uint64), own, copies)
        yield from done()

    at = ["band", "value", "low", "high"]
    path = scratch_path(spark, "links")
    (sent.repartition(*at).sortWithinPartitions(*at)
     .mapInArrow(link, "a binary, b binary, links long").write.parquet(path))
    found = spark.read.parquet(path)

    groups = connected_components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("digest")).agg(F.sum("links").alias("links"))
    member = (texts.select("digest", "copies", "first").join(links, "digest", "left")
              .join(groups.withColumnRenamed("node", "digest"), "digest", "left")
              .withColumn("root", F.coalesce("root", "digest")))
    classes = member.groupBy("root").agg(F.min("first").alias("class_id"))
    known = member.join(classes, "root").select(
        "digest", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("key", "digest").join(known, "digest", "left").select(
        F.col("key").alias(key), F.when(F.col("digest").isNull(), F.col("key")).otherwise(F.col("class_id"))
        .alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
