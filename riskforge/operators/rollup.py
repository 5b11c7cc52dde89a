"""Roll one-to-many history tables up to one row per key, and attach them.

A rollup is one ``groupBy(key).agg(...)`` whose expressions are all
algebraic (min, max, sum, count, mean, sample variance) or exact distinct
counts, so Spark plans a partial aggregate before the shuffle. That map-side
combine is what keeps a very hot key (one applicant holding a large share of
all rows) from landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskforge.functions.columns import qcol, quoted

# Aggregate names accepted in a spec and their output suffix.
FUNCTIONS = ("min", "max", "mean", "sum", "var", "count", "nunique", "size")


def agg_expr(c: str | Column, func: str, empty_sum_zero: bool = True) -> Column:
    """One aggregate with the semantics of the feature pipelines.

    ``sum`` of a group whose values are all missing is 0 (``empty_sum_zero``);
    ``var`` is the sample variance (missing below two values); ``count``
    counts non-missing values, ``size`` counts rows and ``nunique`` counts
    distinct non-missing values exactly.
    """
    x = qcol(c) if isinstance(c, str) else c
    if func == "min":
        return F.min(x)
    if func == "max":
        return F.max(x)
    if func == "mean":
        return F.avg(x)
    if func == "sum":
        s = F.sum(x)
        return F.coalesce(s, F.lit(0)) if empty_sum_zero else s
    if func == "var":
        return F.var_samp(x)
    if func == "count":
        return F.count(x)
    if func == "nunique":
        return F.count_distinct(x)
    if func == "size":
        return F.count(F.lit(1))
    raise ValueError(f"unknown aggregate {func!r}; expected one of {FUNCTIONS}")


def spec_columns(spec: Mapping[str, Sequence[str]], prefix: str = "") -> list[tuple[str, str, str]]:
    """``(column, func, output_name)`` triples of a spec, names
    ``{prefix}{column}_{FUNC}``."""
    return [(c, f, f"{prefix}{c}_{f.upper()}") for c, funcs in spec.items() for f in funcs]


def aggregate_by_spec(df: DataFrame, key: str | Sequence[str], spec: Mapping[str, Sequence[str]],
                      prefix: str = "", extra: Iterable[Column] = (),
                      drop_null_keys: bool = True) -> DataFrame:
    """Apply ``{column: [functions]}`` per key in a single aggregation.

    Rows with a missing key are dropped, as a group-by on a key does in the
    feature pipelines.
    """
    keys = [key] if isinstance(key, str) else list(key)
    exprs = [agg_expr(c, f).alias(name) for c, f, name in spec_columns(spec, prefix)]
    exprs.extend(extra)
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    return df.groupBy(*keys).agg(*exprs)


def aggregate_all(df: DataFrame, key: str, prefix: str,
                  funcs: Sequence[str] = ("min", "max", "mean", "sum", "var"),
                  exclude: Iterable[str] = (), extra: Iterable[Column] = ()) -> DataFrame:
    """Apply ``funcs`` to every non-key numeric column (plus ``extra``
    aggregates) in one aggregation."""
    skip = {key, *exclude}
    cols = [f.name for f in df.schema.fields
            if f.name not in skip and f.dataType.typeName() not in ("string", "boolean")]
    return aggregate_by_spec(df, key, {c: list(funcs) for c in cols}, prefix, extra=extra)


def segment_aggregates(segment: Column, spec: Mapping[str, Sequence[str]], prefix: str) -> list[Column]:
    """Aggregates over the rows of one segment (e.g. active credits), for use in
    the same ``agg`` as the overall ones, which saves a pass and a join per
    segment.

    A key with no row in the segment gets missing values everywhere (even for
    sums), while a key with segment rows whose values are all missing gets a
    sum of 0.
    """
    present = F.count_if(segment) > 0
    out = []
    for c, f, name in spec_columns(spec, prefix):
        value = F.when(segment, qcol(c))
        out.append(F.when(present, agg_expr(value, f)).alias(name))
    return out


def category_shares(c: str, levels: Sequence[str], prefix: str = "",
                    funcs: Sequence[str] = ("sum", "mean")) -> list[Column]:
    """Count and share of each listed level of ``c`` within a key, as
    aggregates of 0/1 indicators (a missing level gives indicator 0)."""
    out = []
    for level in levels:
        ind = F.when(qcol(c) == F.lit(level), F.lit(1)).otherwise(F.lit(0))
        for f in funcs:
            out.append(agg_expr(ind, f).alias(f"{prefix}{c}_{level}_{f.upper()}"))
    return out


def attach(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join a per-key aggregate to its parent. Parents without children
    get missing values, counts included. The parent's row count is kept
    because the right side has one row per key."""
    return left.join(right, on=key, how="left")


def star_join(root: DataFrame, parts: Sequence[DataFrame], key: str) -> DataFrame:
    """Fold of left joins of several per-key aggregates onto the root table."""
    out = root
    for p in parts:
        out = attach(out, p, key)
    return out


def finite_or_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn every non-finite floating value into missing, in one projection
    (built as SQL text, so a wide table costs one call to the JVM)."""
    targets = set(columns) if columns is not None else None
    exprs = []
    for f in df.schema.fields:
        q = quoted(f.name)
        if f.dataType.typeName() in ("double", "float") and (targets is None or f.name in targets):
            exprs.append(f"CASE WHEN NOT isnan({q}) AND abs({q}) != double('inf') THEN {q} END AS {q}")
        else:
            exprs.append(q)
    return df.selectExpr(*exprs)
