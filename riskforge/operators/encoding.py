"""Encoding and scaling: rare-level collapsing, label and one-hot codes,
min-max, standard and robust scaling.

Fitting returns small state (frequent levels, vocabularies, or a few numbers
per column); applying is one projection of built-in expressions.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.functions.columns import qcol, quoted, sql_double
from riskforge.operators.cleaning import fit_quantiles
from riskforge.operators.profiling import level_counts, row_count

RARE = "Rare"


def fit_frequent_levels(df: DataFrame, columns: Sequence[str], threshold: float,
                        null_is_level: bool = False) -> dict[str, set]:
    """Per column, the levels whose share of all rows is at least
    ``threshold`` (at most ``1 / threshold`` of them). With ``null_is_level``
    the missing level may be frequent too (kept as ``None`` in the set)."""
    if not columns:
        return {}
    total = row_count(df)
    counts = level_counts(df, columns, "string", with_null=True)
    frequent = counts.where((F.col("count") / F.lit(float(total))) >= F.lit(float(threshold)))
    out: dict[str, set] = {c: set() for c in columns}
    for r in frequent.collect():
        if r["value"] is None and not null_is_level:
            continue
        out[r["column_name"]].add(r["value"])
    return out


def collapse_rare(df: DataFrame, frequent: Mapping[str, set], null_is_level: bool = False,
                  label: str = RARE) -> DataFrame:
    """Replace levels outside each column's frequent set by ``label``.

    Missing stays missing unless ``null_is_level`` and missing is rare."""
    out = []
    for f in df.schema.fields:
        c = f.name
        if c not in frequent:
            out.append(qcol(c))
            continue
        keep = sorted(v for v in frequent[c] if v is not None)
        x = qcol(c)
        is_kept = x.isin(keep) if keep else F.lit(False)
        if null_is_level:
            null_kept = None in frequent[c]
            expr = F.when(x.isNull(), F.lit(None) if null_kept else F.lit(label)) \
                .when(is_kept, x).otherwise(F.lit(label))
        else:
            expr = F.when(x.isNull(), x).when(is_kept, x).otherwise(F.lit(label))
        out.append(expr.cast("string").alias(c))
    return df.select(*out)


def fit_vocabularies(df: DataFrame, columns: Sequence[str], min_share: float = 0.0) -> dict[str, list]:
    """Sorted distinct non-missing levels per column, in one pass. Text levels
    sort in byte order; numeric columns sort by value (levels kept as text,
    as Spark writes them).

    With ``min_share`` only the first level and those of at least that share of
    all rows are kept, at most ``1 / min_share + 1`` of them: give it for
    columns whose levels grow with the table."""
    if not columns:
        return {}
    counts = level_counts(df, columns, "string", with_null=False)
    numeric = {f.name for f in df.schema.fields if f.dataType.typeName() != "string"}
    if min_share > 0:
        by_value = F.when(F.col("column_name").isin(sorted(numeric)), F.col("value").try_cast("double"))
        first = counts.groupBy("column_name").agg(F.min_by("value", F.struct(by_value, "value")).alias("value"))
        frequent = counts.where(F.col("count") / F.lit(float(row_count(df))) >= F.lit(float(min_share)))
        counts = frequent.select("column_name", "value").union(first).distinct()
    out: dict[str, list] = {c: [] for c in columns}
    for r in counts.select("column_name", "value").collect():
        out[r["column_name"]].append(r["value"])
    return {c: sorted(v, key=(float if c in numeric else (lambda s: s.encode("utf-8"))))
            for c, v in out.items()}


def two_valued_levels(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Levels of the text ``columns`` that have two values, a missing one included."""
    if not columns:
        return {}
    level = F.col("value")
    found = level_counts(df, columns).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("values"), F.min(level).alias("first"), F.max(level).alias("last"))
    return {r["column_name"]: sorted({r["first"], r["last"]}, key=lambda s: s.encode("utf-8"))
            for r in found.where("values = 2").collect()}


def label_encode(df: DataFrame, vocab: Mapping[str, list]) -> DataFrame:
    """Each level becomes its 0-based position in the sorted vocabulary;
    missing (and unseen levels) become missing."""
    out = []
    for f in df.schema.fields:
        c = f.name
        if c in vocab:
            levels = vocab[c]
            codes = F.from_json(F.lit(json.dumps({v: i for i, v in enumerate(levels)})), "map<string,int>")
            expr = F.try_element_at(codes, qcol(c).cast("string"))
            out.append(expr.cast("int").alias(c))
        else:
            out.append(qcol(c))
    return df.select(*out)


def one_hot_names(column: str, levels: Sequence, drop_first: bool, nan_column: bool) -> list[tuple[str, object]]:
    """``(output_name, level)`` pairs; level ``None`` stands for the missing
    indicator ``{column}_nan``."""
    lv = list(levels)[1:] if drop_first else list(levels)
    pairs = [(f"{column}_{v}", v) for v in lv]
    if nan_column:
        pairs.append((f"{column}_nan", None))
    return pairs


def one_hot(df: DataFrame, vocab: Mapping[str, list], drop_first: bool = False,
            nan_column: bool = True) -> tuple[DataFrame, list[str]]:
    """Replace each listed column by 0/1 indicators ``{column}_{level}`` in
    sorted level order (and ``{column}_nan`` if asked). An unseen level gives
    all zeros. Returns the frame and the new column names."""
    out, new = [], []
    for f in df.schema.fields:
        c = f.name
        if c not in vocab:
            out.append(qcol(c))
            continue
        x = qcol(c).cast("string")
        for name, level in one_hot_names(c, vocab[c], drop_first, nan_column):
            ind = x.isNull() if level is None else x.eqNullSafe(F.lit(level))
            out.append(ind.cast("int").alias(name))
            new.append(name)
    return df.select(*out), new


def fit_minmax(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float] | None]:
    """``(min, max)`` per column with more than two distinct non-missing
    values (some value strictly between min and max); ``None`` otherwise.

    Each task reduces a column to its ends and one value between them, so wide
    tables cost no aggregate per column; NaN counts as the largest value.
    """
    if not columns:
        return {}

    def ends(kept: np.ndarray, column: pa.Array) -> np.ndarray:
        """Smallest and largest of the ``kept`` and the new values, and one between them if there is any."""
        values = np.concatenate([kept, column.drop_null().to_numpy(zero_copy_only=False)])
        if not len(values):
            return values
        low, high = np.fmin.reduce(values), values.max()
        if len(kept) == 3:
            return np.array([low, kept[1], high])
        between = values[(values > low) & ((values < high) | (np.isnan(high) & ~np.isnan(values)))][:1]
        same = low == high or np.isnan(low)
        return np.array([low]) if same else np.array([low, *between, high])

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0)] * len(columns)
        for batch in batches:
            kept = [ends(old, column) for old, column in zip(kept, batch.columns)]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(kept)), [len(k) for k in kept]), pa.int32()),
                                          pa.array(np.concatenate(kept), pa.float64())], names=["place", "value"])

    found = (df.selectExpr(*[f"CAST({quoted(c)} AS DOUBLE) AS c{i}" for i, c in enumerate(columns)])
             .mapInArrow(spread, "place int, value double").groupBy("place")
             .agg(F.min("value").alias("low"), F.max("value").alias("high"), F.count_distinct("value").alias("n")).collect())
    ranges = {columns[r["place"]]: (r["low"], r["high"]) for r in found if r["n"] > 2}
    return {c: ranges.get(c) for c in columns}


def minmax_scale(df: DataFrame, ranges: Mapping[str, tuple[float, float] | None], as_double: bool = True) -> DataFrame:
    """``(x - min) / (max - min)`` for fitted columns; other listed columns are
    cast to double (if ``as_double``) and otherwise unchanged."""
    out = []
    for f in df.schema.fields:
        c = f.name
        q = quoted(c)
        if c not in ranges:
            out.append(q)
            continue
        r = ranges[c]
        if r is None:
            out.append(f"CAST({q} AS DOUBLE) AS {q}" if as_double else q)
        else:
            lo, hi = r
            out.append(f"(CAST({q} AS DOUBLE) - {sql_double(lo)}) / {sql_double(hi - lo)} AS {q}")
    return df.selectExpr(*out)


def fit_standard(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """``(mean, population standard deviation)`` per column."""
    row = df.agg(*[F.avg(qcol(c)).alias(f"m::{c}") for c in columns],
                 *[F.stddev_pop(qcol(c)).alias(f"s::{c}") for c in columns]).collect()[0].asDict()
    return {c: (row[f"m::{c}"], row[f"s::{c}"]) for c in columns}


def standard_scale(df: DataFrame, stats: Mapping[str, tuple]) -> DataFrame:
    """``(x - mean) / sd``; a zero deviation divides by 1."""
    out = []
    for f in df.schema.fields:
        c = f.name
        if c in stats:
            m, s = stats[c]
            div = 1.0 if (s is None or s == 0) else s
            out.append(((qcol(c).cast("double") - F.lit(m)) / F.lit(div)).alias(c)
                       if m is not None else qcol(c).cast("double").alias(c))
        else:
            out.append(qcol(c))
    return df.select(*out)


def fit_robust(df: DataFrame, columns: Sequence[str], exact: bool = True) -> dict[str, tuple]:
    """``(q25, median, q75)`` per column, interpolating linearly."""
    return {c: tuple(v) for c, v in fit_quantiles(df, columns, [0.25, 0.5, 0.75], exact).items()}


def robust_scale(df: DataFrame, stats: Mapping[str, tuple]) -> DataFrame:
    """``(x - median) / (q75 - q25)``; a zero range divides by 1."""
    out = []
    for f in df.schema.fields:
        c = f.name
        if c in stats:
            q1, med, q3 = stats[c]
            if med is None:
                out.append(qcol(c).cast("double").alias(c))
                continue
            rng = q3 - q1
            div = 1.0 if rng == 0 else rng
            out.append(((qcol(c).cast("double") - F.lit(med)) / F.lit(div)).alias(c))
        else:
            out.append(qcol(c))
    return df.select(*out)


def string_columns_of(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "string" and f.name not in skip]
