"""Binary files of token ids in patched frame-of-reference blocks.

A block holds up to 4096 ids: its minimum is subtracted, the rest packed at a
bit width that fits most of them, and the few larger ones are patched from an
exception list. A file is

    magic | blocks | index | length of the index (8 bytes) | magic

and the index, an Arrow IPC stream, has the byte position of every block start
and the key and token count of every document.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskforge.session import scratch_path

MAGIC = b"PFORIDS1"
BLOCK = 4096
#: Share of a block's ids that its bit width must fit.
FITTING = 0.98
_HEAD = struct.Struct("<IHHB")  # minimum, ids, exceptions, bit width


def pack_block(ids: np.ndarray) -> bytes:
    """Bytes of one block of 1 to 4096 unsigned 32-bit ids."""
    low = int(ids.min())
    rest = (ids - np.uint32(low)).astype(np.uint32)
    width = int(np.partition(rest, k := int(FITTING * (len(rest) - 1)))[k]).bit_length()
    over = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, dtype=np.int64)
    bits = np.unpackbits(rest.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return b"".join([
        _HEAD.pack(low, len(ids), len(over), width),
        np.packbits(bits[:, :width], bitorder="little").tobytes(),
        over.astype("<u2").tobytes(), rest[over].astype("<u4").tobytes()])


def unpack_block(data: bytes | memoryview, at: int = 0) -> np.ndarray:
    """Ids of the block that starts at ``at``."""
    low, count, patched, width = _HEAD.unpack_from(data, at)
    at += _HEAD.size
    size = (count * width + 7) // 8
    packed = np.frombuffer(data, np.uint8, size, at)
    bits = np.zeros((count, 32), dtype=np.uint8)
    bits[:, :width] = np.unpackbits(packed, count=count * width, bitorder="little").reshape(count, width)
    rest = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel().astype(np.uint32)
    at += size
    places = np.frombuffer(data, "<u2", patched, at)
    rest[places] = np.frombuffer(data, "<u4", patched, at + 2 * patched)
    return rest + np.uint32(low)


class BlockWriter:
    """Writes ids of consecutive documents to an open file."""

    def __init__(self, out: pa.NativeFile, key_type: pa.DataType):
        self.out, self.key_type = out, key_type
        self.waiting: list[bytes] = []
        self.held = self.total = 0
        self.blocks: list[int] = []
        self.keys: list = []
        self.counts: list[int] = []
        out.write(MAGIC)
        self.at = len(MAGIC)

    def add(self, key: object, ids: bytes) -> None:
        """Append a document's ids, given as little-endian unsigned 32-bit integers."""
        self.keys.append(key)
        self.counts.append(len(ids) // 4)
        self.waiting.append(ids)
        self.held += len(ids) // 4
        if self.held >= 16 * BLOCK:
            self._flush(BLOCK)

    def _flush(self, least: int) -> None:
        ids = np.frombuffer(b"".join(self.waiting), dtype="<u4")
        at = 0
        while len(ids) - at >= least and at < len(ids):
            block = pack_block(ids[at:at + BLOCK])
            self.blocks.append(self.at)
            self.out.write(block)
            self.at += len(block)
            at += BLOCK
        self.total += min(at, len(ids))
        self.waiting = [ids[at:].tobytes()]
        self.held = max(0, len(ids) - at)

    def close(self) -> None:
        self._flush(1)
        sink = pa.BufferOutputStream()
        for table in (pa.table({"block": pa.array(self.blocks, pa.int64())}),
                      pa.table({"key": pa.array(self.keys, self.key_type), "n": pa.array(self.counts, pa.int64())})):
            part = pa.BufferOutputStream()
            with pa.ipc.new_stream(part, table.schema) as stream:
                stream.write_table(table)
            data = part.getvalue()
            sink.write(struct.pack("<Q", data.size))
            sink.write(data)
        index = sink.getvalue()
        self.out.write(index)
        self.out.write(struct.pack("<Q", index.size) + MAGIC)
        self.out.close()


def _ids(file: pa.NativeFile, starts: np.ndarray, end: int) -> Iterator[np.ndarray]:
    """Ids of the blocks in order, reading a few megabytes at a time."""
    bounds = np.append(starts, end)
    for first in range(0, len(starts), 512):
        last = min(first + 512, len(starts))
        file.seek(int(bounds[first]))
        data = file.read(int(bounds[last] - bounds[first]))
        for at in bounds[first:last]:
            yield unpack_block(data, int(at - bounds[first]))


def read_file(file: pa.NativeFile) -> Iterator[tuple[object, np.ndarray]]:
    """Key and ids of every document of a file, in order."""
    size = file.size()
    file.seek(size - 8 - len(MAGIC))
    tail = file.read()
    if tail[8:] != MAGIC:
        raise ValueError("not a finished file of packed token ids")
    end = size - 8 - len(MAGIC) - struct.unpack("<Q", tail[:8])[0]
    file.seek(end)
    tables = []
    for _ in range(2):
        data = file.read(struct.unpack("<Q", file.read(8))[0])
        tables.append(pa.ipc.open_stream(data).read_all())
    blocks = _ids(file, tables[0]["block"].to_numpy(), end)
    held = np.zeros(0, dtype=np.uint32)
    for batch in tables[1].to_batches():
        for key, n in zip(batch["key"].to_pylist(), batch["n"].to_pylist()):
            parts, have = [held], len(held)
            while have < n:
                parts.append(next(blocks))
                have += len(parts[-1])
            joined = np.concatenate(parts) if len(parts) > 1 else held
            yield key, joined[:n]
            held = joined[n:]


def _open(folder: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder given as a URI or an absolute path."""
    return pafs.FileSystem.from_uri(folder)


def write_ids(docs: DataFrame, encoder: Callable[[], Callable[[str], bytes]], folder: str,
              key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode documents in ascending order of ``key`` into packed files under ``folder``.

    ``encoder`` makes, once in each task, the function from a text to its ids
    as little-endian bytes. Null texts count as empty; null keys come first;
    rows of one key stand together in text order. Returns file (its name),
    place (its rank in key order), n_docs and n_tokens. A task writes under a
    name of its own and renames when done, and only files of tasks that
    succeeded are returned, so a repeated task leaves no double rows.
    """
    spark = docs.sparkSession
    kind = docs.schema[key].dataType.simpleString()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _open(folder)
        fs.create_dir(root, recursive=True)
        place, name, writer, encode = TaskContext.get().partitionId(), "", None, encoder()
        for batch in batches:
            if writer is None:
                name = f"ids-{place:06d}-{uuid.uuid4().hex[:12]}.pfor"
                writer = BlockWriter(fs.open_output_stream(f"{root}/.{name}"), batch.column("key").type)
            for k, x in zip(batch.column("key").to_pylist(), batch.column("text")):
                writer.add(k, encode(x.as_py() or ""))
        if writer is not None:
            writer.close()
            fs.move(f"{root}/.{name}", f"{root}/{name}")
            yield pa.RecordBatch.from_pydict({
                "file": [name], "place": pa.array([place], pa.int32()),
                "n_docs": [len(writer.keys)], "n_tokens": [writer.total]})

    ordered = (docs.select(F.col(key).cast(kind).alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key", "text"))
    manifest = scratch_path(spark, "packed-files")
    ordered.mapInArrow(write, "file string, place int, n_docs long, n_tokens long").write.parquet(manifest)
    return spark.read.parquet(manifest)


def read_ids(spark: SparkSession, folder: str, files: DataFrame, key: str = "doc_id",
             key_type: str = "bigint") -> DataFrame:
    """One row per document of packed files: ``key``, start, n_tokens, ids_crc32 and ids.

    ``files`` is what ``write_ids`` returned, one row per written partition.
    ``start`` counts the ids of all documents before it.
    """
    listed, start = [], 0
    for row in files.orderBy("place").collect():
        listed.append((os.path.basename(row["file"]), start))
        start += row["n_tokens"]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _open(folder)
        for batch in batches:
            for name, at in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                with fs.open_input_file(f"{root}/{name}") as file:
                    rows, held = [], 0
                    for k, ids in read_file(file):
                        data = ids.astype("<u4").tobytes()
                        rows.append((k, at, len(ids), zlib.crc32(data), data))
                        at, held = at + len(ids), held + len(data)
                        if held >= 4 << 20:
                            yield _batch(rows, schema)
                            rows, held = [], 0
                    if rows:
                        yield _batch(rows, schema)

    out = StructType.fromDDL(f"key {key_type}, start long, n_tokens long, ids_crc32 long, ids binary")
    schema = to_arrow_schema(out)
    table = spark.createDataFrame(listed, "file string, start long")
    return (table.repartition(max(1, len(listed)), "file").mapInArrow(read, out)
            .withColumnRenamed("key", key))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
