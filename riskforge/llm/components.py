"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.session import scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected to) for all but the roots.

    ``edges`` has columns a and b. Rounds of large-star and small-star steps
    hang every node below smaller neighbours until nothing moves, in a number
    of rounds logarithmic in the graph's size. Each round is a written table.
    """
    spark = edges.sparkSession

    def kept(df: DataFrame) -> DataFrame:
        path = scratch_path(spark, "components")
        df.write.parquet(path)
        return spark.read.parquet(path)

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = kept(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, after = None, state(now)
    while after != before and after[0]:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        now = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        least = now.groupBy("a").agg(F.min("b").alias("root"))
        now = kept(now.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
                   .filter("a <> b").distinct())
        before, after = after, state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
