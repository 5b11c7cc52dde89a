"""Column expressions used by the feature pipelines.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and work with ANSI mode on.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- missing values and sentinels -------------------------------------------------------------


def sentinel_to_null(c: str | Column, value) -> Column:
    """A magic value (``365243`` "no date", ``0`` "unknown", ...) becomes missing."""
    return F.nullif(col(c), F.lit(value))


def nonfinite_to_null(c: str | Column) -> Column:
    """``NaN``, ``+inf`` and ``-inf`` become missing; other values pass."""
    x = col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(INF)), x)


# --- arithmetic -------------------------------------------------------------------------------


def ratio(a: str | Column, b: str | Column, scale: float = 1.0, on_zero: str = "ieee") -> Column:
    """``a / b * scale`` as a double.

    ``on_zero='ieee'`` follows IEEE division: ``x/0`` is ``+inf`` or ``-inf`` by
    the sign of ``x`` and ``0/0`` is missing, so an infinity can flow through an
    aggregate and be nulled afterwards. ``on_zero='null'`` makes any division by
    zero missing.
    """
    a, b = col(a).cast("double"), col(b).cast("double")
    q = F.try_divide(a, b)
    if on_zero == "null":
        out = q
    elif on_zero == "ieee":
        out = (
            F.when(b == 0, F.when(a > 0, F.lit(INF)).when(a < 0, F.lit(-INF)))
            .otherwise(q)
        )
    else:
        raise ValueError(f"on_zero must be 'ieee' or 'null', not {on_zero!r}")
    return out * F.lit(float(scale)) if scale != 1.0 else out


def guarded_ratio(a: str | Column, b: str | Column) -> Column:
    """``a / b``, missing where ``b`` is 0 or missing."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def finite_ratio(a: str | Column, b: str | Column) -> Column:
    """``a / b`` that is missing for a zero divisor and for any non-finite result."""
    return nonfinite_to_null(guarded_ratio(a, b))


def weighted_sum(weights: Mapping[str, float] | Sequence[tuple[str | Column, float]]) -> Column:
    """Linear score ``w1*a + w2*b + ...``, folded left to right; one missing
    term makes the result missing."""
    items = list(weights.items()) if isinstance(weights, Mapping) else list(weights)
    terms = [F.lit(float(w)) * col(c) for c, w in items]
    return reduce(lambda x, y: x + y, terms)


def power(base: str | Column, exponent: str | Column | float) -> Column:
    """``base ** exponent`` as a double; missing when either side is missing."""
    e = exponent if isinstance(exponent, Column) else (
        F.col(exponent) if isinstance(exponent, str) else F.lit(float(exponent)))
    return F.pow(col(base), e)


def flag_fraction(columns: Iterable[str]) -> Column:
    """Row sum over a family of columns divided by the family size; missing
    counts as 0."""
    cols = list(columns)
    if not cols:
        return F.lit(None).cast("double")
    total = reduce(lambda x, y: x + y, [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols])
    return total / F.lit(float(len(cols)))


def positive_part(c: str | Column) -> Column:
    """``x`` if positive, else 0; missing gives 0 (``greatest`` skips nulls)."""
    return F.greatest(col(c), F.lit(0))


def mean_interval(min_c: str | Column, max_c: str | Column, count_c: str | Column,
                  unit_days: int = 30) -> Column:
    """``(max - min) / (unit_days * count)`` rounded half to even."""
    return F.bround(
        F.try_divide((col(max_c) - col(min_c)).cast("double"),
                     (F.lit(unit_days) * col(count_c)).cast("double")), 0)


def condition_flag(cond: Column) -> Column:
    """A condition as 0/1; a missing comparison gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


# --- text flags and level recoding ------------------------------------------------------------


def yes_no_flag(c: str | Column) -> Column:
    """Missing stays missing; a value containing a capital ``N`` is 0; any other
    value is 1 (so lower-case ``no`` is 1)."""
    x = col(c)
    return F.when(x.isNull(), F.lit(None).cast("int")).otherwise(
        F.when(x.contains("N"), F.lit(0)).otherwise(F.lit(1)))


def recode_levels(c: str | Column, levels: Iterable[str], label: str) -> Column:
    """Listed levels (exact matches) become ``label``; others and nulls pass."""
    x = col(c)
    lv = list(levels)
    return F.when(x.isin(lv), F.lit(label)).otherwise(x)


def quoted(name: str) -> str:
    """A column name quoted for a SQL expression string."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float) -> str:
    """A double literal for a SQL expression string (exact, and valid for
    NaN and the infinities too)."""
    return f"double('{float(value)!r}')"


def sql_literal(value) -> str | None:
    """A SQL literal for a number, a flag or text; ``None`` for other kinds
    (callers then build the expression as a Column)."""
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return f"CAST({value} AS BIGINT)"
    if isinstance(value, float):
        return sql_double(value)
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return None


def qcol(name: str) -> Column:
    """A column by its exact name, quoted so that dots, spaces and other
    characters in generated names are taken literally."""
    return F.col("`" + name.replace("`", "``") + "`")
