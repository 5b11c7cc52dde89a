"""Deal documents to shards of near-equal size, equal texts together.

Longest-processing-time scheduling: groups of equal texts, largest first, each
go to the shard with the least bytes so far, found through a heap. A corpus
has too many groups to schedule one by one in one place, so only groups that
matter for the balance are scheduled alone; the many small ones travel in a
fixed number of bundles. Bundles get ever smaller towards the last, and the
last ones even out what the large ones left uneven.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskforge.session import scratch_path

BUNDLES = 4096
SLOT_ROWS = 1000


def least_loaded(sizes: list[tuple[int, str]], shards: int) -> dict[str, int]:
    """Shard of every item of ``(size, name)``: largest first, to the least-loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, name in sorted(sizes, key=lambda x: (-x[0], x[1])):
        load, shard = heap[0]
        placed[name] = shard
        heapq.heapreplace(heap, (load + size, shard))
    return placed


def _bundle(digest: Column) -> Column:
    """Bundle of a small group. Bundle i holds a share of the groups that falls linearly with i."""
    share = F.pmod(F.xxhash64(digest), F.lit(1 << 40)) / float(1 << 40)
    return F.floor(BUNDLES * (1 - F.sqrt(1 - share))).cast("string")


def assign_shards(docs: DataFrame, shards: int = 8, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row per document: ``key``, size, text_crc32, shard and slot.

    ``size`` is the UTF-8 length of the text plus 1. Rows of equal text share a
    shard; null counts as the empty text, so both stand together. ``slot``
    numbers the rows of a shard from 0 without gaps, in no promised order.
    Repeated rows each get a slot. An empty table gives an empty result, and
    further columns of ``docs`` play no part.

    At most ``BUNDLES`` bundles and ``BUNDLES`` single groups reach the driver:
    a group is single only if it holds more than 1/``BUNDLES`` of all bytes.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    path = scratch_path(spark, "shard-sizes")
    (docs.select(F.col(key).alias("key"), (F.octet_length(body) + 1).cast("long").alias("size"),
                 F.crc32(body).alias("text_crc32"), F.unhex(F.sha2(body, 256)).alias("digest"))
     .write.parquet(path))
    rows = spark.read.parquet(path)

    total, count = rows.agg(F.sum("size"), F.count("*")).first()
    groups = rows.groupBy("digest").agg(F.sum("size").alias("bytes"))
    alone = F.col("bytes") > (total or 0) / BUNDLES
    item = F.when(alone, F.hex("digest")).otherwise(_bundle(F.col("digest")))
    items = groups.groupBy(item.alias("item")).agg(F.sum("bytes").alias("bytes")).collect()
    placed = least_loaded([(r["bytes"], r["item"]) for r in items], shards)
    plan = spark.createDataFrame(list(placed.items()), "item string, shard int")

    singles = [name for name in placed if len(name) == 64]
    known = spark.createDataFrame([(x,) for x in singles], "single string")
    dealt = (rows.join(F.broadcast(known), F.hex("digest") == F.col("single"), "left")
             .withColumn("item", F.coalesce("single", _bundle(F.col("digest"))))
             .join(F.broadcast(plan), "item")
             .select("key", "size", "text_crc32", "shard",
                     F.pmod(F.xxhash64("key", "text_crc32"),
                            F.lit(max(1, count // SLOT_ROWS))).alias("part")))
    parts = dealt.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "part").orderBy("key")
    return (dealt.withColumn("place", F.row_number().over(within) - 1)
            .join(parts, ["shard", "part"])
            .select(F.col("key").alias(key), "size", "text_crc32", "shard",
                    (F.col("first") + F.col("place")).cast("long").alias("slot")))
