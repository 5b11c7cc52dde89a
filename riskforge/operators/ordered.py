"""Global ranks and running totals without a single-partition window.

A window ordered over a whole table runs in one task. Here the order is cut
into value ranges (buckets) first: per-bucket totals are small, their running
offsets are computed on that small table and broadcast back, and the window
then runs per ``(group, bucket)`` in parallel. The bucket must be a
non-decreasing function of the order, so that equal values share a bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bucket count used when the caller gives none; the broadcast offset table
# has at most groups x buckets rows.
DEFAULT_BUCKETS = 256


def _offsets(bucketed: DataFrame, groups: list[str], sum_cols: Sequence[str]) -> DataFrame:
    per_bucket = bucketed.groupBy(*groups, "__bucket").agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(c).alias(f"__s_{c}") for c in sum_cols])
    before = Window.partitionBy(*groups).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select(
        *groups, "__bucket",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off_n"),
        *[F.coalesce(F.sum(f"__s_{c}").over(before), F.lit(0)).alias(f"__off_{c}") for c in sum_cols])


def rank_and_running_totals(df: DataFrame, bucket: Column, order_cols: Sequence[str | Column],
                            sum_cols: Sequence[str] = (), group_cols: Sequence[str] = (),
                            index_col: str = "row_index", prefix: str = "cum_") -> DataFrame:
    """Add a 0-based position within each group in ``order_cols`` order, and for
    each of ``sum_cols`` the running total over the rows *before* the current
    one (``{prefix}{c}``).

    ``bucket`` must be an integer expression that never decreases along the
    order (ties in the order must get the same bucket).
    """
    groups = list(group_cols)
    b = df.withColumn("__bucket", bucket.cast("int"))
    offsets = F.broadcast(_offsets(b, groups, sum_cols))
    joined = b.join(offsets, groups + ["__bucket"], "inner")
    w = Window.partitionBy(*groups, "__bucket").orderBy(*order_cols)
    w_before = w.rowsBetween(Window.unboundedPreceding, -1)
    out = joined.select(
        *[F.col("`" + c.replace("`", "``") + "`") for c in df.columns],
        (F.col("__off_n") + F.row_number().over(w) - F.lit(1)).alias(index_col),
        *[(F.col(f"__off_{c}") + F.coalesce(F.sum(c).over(w_before), F.lit(0))).alias(f"{prefix}{c}")
          for c in sum_cols])
    return out


def uniform_bucket(u: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket of a value spread uniformly over ``[0, 1)`` (a hash fraction)."""
    return F.least(F.floor(u * F.lit(buckets)), F.lit(buckets - 1)).cast("int")


def quantile_bucket(df: DataFrame, value: str, group_cols: Sequence[str] = (),
                    buckets: int = DEFAULT_BUCKETS) -> tuple[DataFrame, Column]:
    """Attach range buckets of ``value`` (per group) from approximate
    quantiles: returns the frame with a ``__bounds`` array column and the
    bucket expression ``number of bounds <= value``. The bounds table has one
    row per group and is broadcast."""
    groups = list(group_cols)
    probs = [i / buckets for i in range(1, buckets)]
    approx = F.array_distinct(
        F.percentile_approx(F.col(value).cast("double"), probs, 10 * buckets)).alias("__bounds")
    if groups:
        bounds = df.groupBy(*groups).agg(approx)
        framed = df.join(F.broadcast(bounds), groups, "inner")
    else:
        row = df.agg(approx).collect()[0]
        lits = [F.lit(float(v)) for v in (row["__bounds"] or [])]
        framed = df.withColumn("__bounds", F.array(*lits).cast("array<double>"))
    bucket = F.size(F.filter(F.col("__bounds"), lambda x: x <= F.col(value).cast("double")))
    return framed, bucket
