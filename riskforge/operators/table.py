"""Table-level operators: projections by name pattern, name sanitising,
filters with pandas-style missing-value rules, storage type narrowing,
dictionary lookups, top-k and union by name."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DoubleType, FloatType, IntegerType, LongType, NumericType,
                               ShortType)

from riskforge.functions.columns import qcol


def select_by_pattern(df: DataFrame, contains: str, lacks: str | None = None) -> list[str]:
    """Names containing ``contains`` and, if given, not containing ``lacks``."""
    return [c for c in df.columns if contains in c and (lacks is None or lacks not in c)]


_BAD = re.compile(r"[^A-Za-z0-9_]")


def sanitized_names(names: Sequence[str]) -> list[str]:
    """Delete characters outside ``[A-Za-z0-9_]``; names that collide (Spark
    compares names without case) get ``_2``, ``_3``... in order."""
    seen: dict[str, int] = {}
    out = []
    for n in names:
        base = _BAD.sub("", n) or "col"
        cand, i = base, 1
        while cand.lower() in seen:
            i += 1
            cand = f"{base}_{i}"
        seen[cand.lower()] = 1
        out.append(cand)
    return out


def not_equal(c: str, value) -> Column:
    """``c != value`` that keeps rows where ``c`` is missing."""
    return ~qcol(c).eqNullSafe(F.lit(value))


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; columns absent from a frame become missing."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


# Integer storage types from narrowest to widest, with their value ranges.
INTEGER_TYPES = [("tinyint", -128, 127), ("smallint", -32768, 32767),
                 ("int", -2147483648, 2147483647), ("bigint", -(2 ** 63), 2 ** 63 - 1)]
FLOAT_MAX = 3.4028234663852886e38

_SPARK_TYPE = {"tinyint": ByteType(), "smallint": ShortType(), "int": IntegerType(), "bigint": LongType(),
               "float": FloatType(), "double": DoubleType()}


def fit_narrow_types(df: DataFrame) -> list[tuple[str, float, float, str]]:
    """``(column, min, max, narrow_type)`` per numeric column with a value:
    the first integer type whose range strictly contains min and max, and for
    floating columns ``float`` when both lie strictly inside float's finite
    range. One aggregation for all columns."""
    fields = [f for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    if not fields:
        return []
    row = df.agg(*[F.min(qcol(f.name)).alias(f"min::{f.name}") for f in fields],
                 *[F.max(qcol(f.name)).alias(f"max::{f.name}") for f in fields]).collect()[0].asDict()
    out = []
    for f in fields:
        lo, hi = row[f"min::{f.name}"], row[f"max::{f.name}"]
        if lo is None:
            continue
        if isinstance(f.dataType, (FloatType, DoubleType)):
            t = "float" if (-FLOAT_MAX < lo and hi < FLOAT_MAX) else "double"
        else:
            t = next(name for name, least, greatest in INTEGER_TYPES if least < lo and hi < greatest) \
                if any(least < lo and hi < greatest for _, least, greatest in INTEGER_TYPES) else "bigint"
        out.append((f.name, float(lo), float(hi), t))
    return out


def narrow(df: DataFrame, types: Sequence[tuple[str, float, float, str]]) -> DataFrame:
    """Cast columns to their fitted storage types (for a compact stored copy;
    arithmetic on narrow integers can overflow, so compute on the wide
    table)."""
    chosen = {c: t for c, _, _, t in types}
    return df.select(*[qcol(c).cast(_SPARK_TYPE[chosen[c]]).alias(c) if c in chosen else qcol(c)
                       for c in df.columns])


def describe_column(dictionary: DataFrame, table: str, column: str) -> DataFrame:
    """Dictionary entries whose ``Table`` and ``Row`` equal the arguments exactly."""
    return dictionary.where((F.col("Table") == F.lit(table)) & (F.col("Row") == F.lit(column))) \
        .select("entry_id", "Row", "Special", "Description")


def ranked(df: DataFrame, by: str, tiebreak: str, rank_col: str = "rank") -> DataFrame:
    """Add a 1-based rank by ``by`` descending. For bounded report tables only
    (e.g. one row per feature or per model): the window has no partition."""
    w = Window.orderBy(F.desc_nulls_last(by), F.asc(tiebreak))
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))
