"""Seeded, partition-independent holdout splits and class-balanced folds.

Membership comes from a hash of ``seed:key`` (the first 8 hex digits of an
MD5, a fraction in ``[0, 1)``), so it depends neither on row order nor on
partitioning, and the same expression is available in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskforge.functions.columns import qcol
from riskforge.operators.ordered import rank_and_running_totals, uniform_bucket

TWO_POW_32 = 4294967296.0


def hash_fraction(key: str | Column, seed: int) -> Column:
    """``int(md5(f'{seed}:{key}')[:8], 16) / 2**32``."""
    k = qcol(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").cast("double") / F.lit(TWO_POW_32)


def holdout_flag(key: str, seed: int = 1, share: float = 0.2) -> Column:
    """True for about ``share`` of keys."""
    return hash_fraction(key, seed) < F.lit(float(share))


def holdout_split(df: DataFrame, key: str, seed: int = 1, share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """``(train, holdout)``, unstratified."""
    flag = holdout_flag(key, seed, share)
    return df.where(~flag), df.where(flag)


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 3, seed: int = 1,
                     fold_col: str = "fold") -> DataFrame:
    """Add ``fold`` in ``0..k-1``: within each class rows are ordered by
    ``(hash, key)`` and dealt round-robin, so fold sizes per class differ by
    at most one. Rows with a missing label get no fold."""
    h = hash_fraction(key, seed)
    base = df.withColumn("__h", h)
    ranked = rank_and_running_totals(base, uniform_bucket(F.col("__h")), ["__h", key],
                                     group_cols=[label], index_col="__pos")
    return ranked.select(*[qcol(c) for c in df.columns],
                         (F.col("__pos") % F.lit(k)).cast("int").alias(fold_col))
