"""Cleaning: fitted imputation, outlier fences and clamping, column pruning.

Fitting computes every column's statistic in one aggregation and returns a
small dict to the driver; applying is a single projection. Statistics are
fitted on whatever rows the caller passes (all rows, or training rows only
to avoid leakage).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskforge.functions.columns import qcol, quoted, sql_literal
from riskforge.operators.profiling import long_values, row_count

# Relative rank accuracy of approximate quantiles: 1 / ACCURACY of the rows.
APPROX_ACCURACY = 10_000
# Rows of a table, and values around a quantile, that one task may gather and sort.
GATHERED_ROWS = 200_000
GATHERED_VALUES = 10_000


def fit_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                  exact: bool = True, accuracy: int = APPROX_ACCURACY) -> dict[str, list[float | None]]:
    """Quantiles of every column.

    ``exact`` interpolates linearly between sorted non-missing values: up to
    ``GATHERED_ROWS`` rows in one aggregation, beyond it by
    ``narrowed_quantiles``; otherwise ``percentile_approx`` returns an observed
    value whose rank is within ``n / accuracy`` of the exact rank. Either way
    no task holds a column's values.
    """
    if not columns:
        return {}
    ps = [float(p) for p in probs]
    if exact and row_count(df) > GATHERED_ROWS:
        return narrowed_quantiles(df, columns, ps, accuracy)
    if exact:
        exprs = [F.percentile(qcol(c).cast("double"), F.array(*[F.lit(p) for p in ps])).alias(c)
                 for c in columns]
    else:
        exprs = [F.percentile_approx(qcol(c).cast("double"), ps, accuracy).alias(c) for c in columns]
    row = df.agg(*exprs).collect()[0].asDict()
    return {c: (list(row[c]) if row[c] is not None else [None] * len(ps)) for c in columns}


def narrowed_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                       accuracy: int = APPROX_ACCURACY) -> dict[str, list[float | None]]:
    """Exact quantiles of columns too long to gather.

    Each quantile lies between two neighbouring values in sorted order. Approximate
    quantiles just below and above a value's rank enclose it; values within are
    counted and enclosed again until few enough are left to sort them.
    """
    x = {c: f"CAST({quoted(c)} AS DOUBLE)" for c in columns}
    sizes = df.selectExpr(*[f"count({quoted(c)}) AS {quoted(c)}" for c in columns]).first().asDict()
    ranks = {(c, k) for c in columns for p in probs if sizes[c]
             for k in (math.floor(p * (sizes[c] - 1)), math.ceil(p * (sizes[c] - 1)))}
    # Per searched rank: lowest and highest candidate value, rows below them, rows among them.
    spans = {r: (-math.inf, math.inf, 0, sizes[r[0]]) for r in ranks}

    def among(r) -> str:
        low, high = (f"CAST('{v!r}' AS DOUBLE)" for v in spans[r][:2])
        return f"{x[r[0]]} BETWEEN {low} AND {high}"

    def ask(wanted: list, expression) -> list:
        return list(df.selectExpr(*[f"{expression(r)} AS a{i}" for i, r in enumerate(wanted)]).first())

    while wide := [r for r, (low, high, _, n) in spans.items() if low < high and n > GATHERED_VALUES]:
        def enclosing(r) -> str:
            share, slack = (r[1] - spans[r][2]) / spans[r][3], 2 / accuracy
            return (f"percentile_approx(IF({among(r)}, {x[r[0]]}, NULL), "
                    f"array({max(0.0, share - slack)!r}D, {min(1.0, share + slack)!r}D), {accuracy})")

        for r, (low, high) in zip(wide, ask(wide, enclosing)):
            spans[r] = (low, high, *spans[r][2:])
        def sizes_of(r) -> str:
            low, high = (f"CAST('{v!r}' AS DOUBLE)" for v in spans[r][:2])
            return (f"struct(count_if({x[r[0]]} < {low}), count_if({among(r)}), "
                    f"count_if({x[r[0]]} = {low}), count_if({x[r[0]]} = {high}))")

        for r, (below, n, lowest, highest) in zip(wide, ask(wide, sizes_of)):
            low, high = spans[r][:2]
            if r[1] < below + lowest:
                high = low
            elif r[1] >= below + n - highest:
                low = high
            else:  # strictly between the two, so every round leaves fewer values
                low, high = math.nextafter(low, math.inf), math.nextafter(high, -math.inf)
                below, n = below + lowest, n - lowest - highest
            spans[r] = (low, high, below, n)
    few = [r for r in spans if spans[r][0] < spans[r][1]]
    values = {r: spans[r][0] for r in spans}
    if few:
        values |= dict(zip(few, ask(few, lambda r: (
            f"element_at(array_sort(collect_list(IF({among(r)}, {x[r[0]]}, NULL))), {r[1] - spans[r][2] + 1})"))))
    out = {}
    for c in columns:
        at = [p * (sizes[c] - 1) for p in probs]
        out[c] = [values[c, math.floor(a)] + (a - math.floor(a)) * (values[c, math.ceil(a)] - values[c, math.floor(a)])
                  if sizes[c] else None for a in at]
    return out


def fit_medians(df: DataFrame, columns: Sequence[str], exact: bool = True) -> dict[str, float | None]:
    return {c: v[0] for c, v in fit_quantiles(df, columns, [0.5], exact).items()}


def impute(df: DataFrame, fills: Mapping[str, object], cast: str | None = None) -> DataFrame:
    """Replace missing values of the listed columns by their fill value, in
    one projection; other columns pass unchanged."""
    out = []
    for f in df.schema.fields:
        c = f.name
        if c in fills:
            x = qcol(c).cast(cast) if cast else qcol(c)
            v = fills[c]
            out.append((F.coalesce(x, F.lit(v)) if v is not None else x).alias(c))
        else:
            out.append(qcol(c))
    return df.select(*out)


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-missing level per column; a tie goes to the smallest
    level in byte order.

    Level counts are aggregated per ``(column, level)``; the winner per column
    is then a plain ``min`` over ``(-count, level)``, so no column's levels
    are ever gathered in one place.
    """
    if not columns:
        return {}
    counts = long_values(df, columns, "string").where(F.col("value").isNotNull()) \
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column_name").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("b"))
    found = {r["column_name"]: r["b"]["value"] for r in best.collect()}
    return {c: found.get(c) for c in columns}


def fences_from(a: float | None, b: float | None, k: float = 1.5) -> tuple[float | None, float | None]:
    """Outlier fences ``a - k(b - a)`` and ``b + k(b - a)``."""
    if a is None or b is None:
        return None, None
    r = b - a
    return a - k * r, b + k * r


def fit_outlier_fences(df: DataFrame, columns: Sequence[str], q1: float = 0.25, q3: float = 0.75,
                       exact: bool = True) -> dict[str, tuple[float | None, float | None, float | None, float | None]]:
    """Per column ``(a, b, low, up)``: the two quantiles and the fences."""
    qs = fit_quantiles(df, columns, [q1, q3], exact)
    out = {}
    for c in columns:
        a, b = qs[c]
        low, up = fences_from(a, b)
        out[c] = (a, b, low, up)
    return out


def clamp(c: str | Column, low: float | None, up: float | None) -> Column:
    """Clamp to ``[low, up]``; missing stays missing (``least``/``greatest``
    would replace it with a fence)."""
    x = qcol(c) if isinstance(c, str) else c
    if low is None or up is None:
        return x
    return F.when(x < F.lit(low), F.lit(low)).when(x > F.lit(up), F.lit(up)).otherwise(x)


def cap_outliers(df: DataFrame, fences: Mapping[str, tuple], as_double: bool = True) -> DataFrame:
    """Apply fitted fences to their columns in one projection."""
    out = []
    for f in df.schema.fields:
        c = f.name
        if c in fences:
            low, up = fences[c][-2], fences[c][-1]
            x = qcol(c).cast("double") if as_double else qcol(c)
            out.append(clamp(x, low, up).alias(c))
        else:
            out.append(qcol(c))
    return df.select(*out)


def min_max_counts(df: DataFrame, columns: Sequence[str]) -> dict:
    """One pass: the row count ``__n`` and per column ``min::``, ``max::``
    and ``cnt::`` (non-missing values), built as SQL text so a wide table
    costs one call to the JVM."""
    exprs = ["count(1) AS __n"]
    for c in columns:
        q = quoted(c)
        exprs += [f"min({q}) AS {quoted('min::' + c)}", f"max({q}) AS {quoted('max::' + c)}",
                  f"count({q}) AS {quoted('cnt::' + c)}"]
    return df.selectExpr(*exprs).collect()[0].asDict()


def binary_candidates(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """For each column: min, max, non-missing and missing counts, and whether a
    value lies strictly between min and max (i.e. more than two distinct
    non-missing values). Two single-row aggregations, no shuffle of values."""
    if not columns:
        return {}
    first = min_max_counts(df, columns)
    text, cols = [], []
    for c in columns:
        lo, hi = first[f"min::{c}"], first[f"max::{c}"]
        if lo is None:
            continue
        q, lo_s, hi_s = quoted(c), sql_literal(lo), sql_literal(hi)
        if lo_s is not None and hi_s is not None:
            text += [f"count_if({q} > {lo_s} AND {q} < {hi_s}) AS {quoted('mid::' + c)}",
                     f"count_if({q} = {lo_s}) AS {quoted('nmin::' + c)}",
                     f"count_if({q} = {hi_s}) AS {quoted('nmax::' + c)}"]
        else:
            cols += [F.count_if((qcol(c) > F.lit(lo)) & (qcol(c) < F.lit(hi))).alias(f"mid::{c}"),
                     F.count_if(qcol(c) == F.lit(lo)).alias(f"nmin::{c}"),
                     F.count_if(qcol(c) == F.lit(hi)).alias(f"nmax::{c}")]
    if cols:
        second = df.agg(*[F.expr(t) for t in text], *cols).collect()[0].asDict()
    else:
        second = df.selectExpr(*text).collect()[0].asDict() if text else {}
    n = int(first["__n"])
    out = {}
    for c in columns:
        lo, hi, cnt = first[f"min::{c}"], first[f"max::{c}"], int(first[f"cnt::{c}"])
        info = {"rows": n, "min": lo, "max": hi, "non_null": cnt, "nulls": n - cnt,
                "has_middle": bool(second.get(f"mid::{c}", 0)),
                "n_min": int(second.get(f"nmin::{c}", 0) or 0), "n_max": int(second.get(f"nmax::{c}", 0) or 0)}
        if lo is None:
            info["distinct_non_null"] = 0
        elif info["has_middle"]:
            info["distinct_non_null"] = 3  # at least three
        else:
            info["distinct_non_null"] = 1 if lo == hi else 2
        out[c] = info
    return out


def sparse_binary_columns(df: DataFrame, columns: Sequence[str], threshold: float = 0.01) -> dict[str, float]:
    """Columns with exactly two values (missing counting as one) where some
    non-missing value covers under ``threshold`` of all rows; maps each to the
    smallest share of a non-missing value."""
    info = binary_candidates(df, columns)
    out = {}
    for c, i in info.items():
        values = i["distinct_non_null"] + (1 if i["nulls"] > 0 else 0)
        if values != 2 or i["distinct_non_null"] == 0 or i["rows"] == 0:
            continue
        shares = [i["n_min"] / i["rows"]]
        if i["distinct_non_null"] == 2:
            shares.append(i["n_max"] / i["rows"])
        rare = min(shares)
        if rare < threshold:
            out[c] = rare
    return out


def constant_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    """Columns with exactly one value, missing counting as a value (so an
    all-missing column is constant and ``{v, null}`` is not)."""
    cols = list(columns) if columns is not None else df.columns
    row = min_max_counts(df, cols)
    n = int(row["__n"])
    out = []
    for c in cols:
        cnt = int(row[f"cnt::{c}"])
        if cnt == 0 or (cnt == n and row[f"min::{c}"] == row[f"max::{c}"]):
            out.append(c)
    return out


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows without a missing value in any column."""
    return df.dropna(how="any")
