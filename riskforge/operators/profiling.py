"""Table profiling: shapes, nulls, distinct counts, column roles, level reports.

Every profile is computed in a fixed number of passes, whatever the number
of columns: per-column statistics go into one ``agg``, and per-level counts
use one ``unpivot`` followed by a two-key aggregation (partially aggregated
before the shuffle). Only bounded results (one row per column, or the
frequent levels) ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from riskforge.functions.columns import qcol, quoted, sql_literal

STRING, NUMERIC = "string", "numeric"


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in skip]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in skip]


def unpivot_named(df: DataFrame, values: Sequence[tuple[str, Column]], ids: Sequence[Column] = (),
                  name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Unpivot ``(name, expression)`` pairs into ``(name_col, value_col)`` rows.

    Values are unpivoted under positional aliases and the names put back from
    a literal map, so any column name (dots and spaces included) is safe."""
    aliases = [f"__v{i}" for i in range(len(values))]
    wide = df.select(*ids, *[e.alias(a) for a, (_, e) in zip(aliases, values)])
    id_names = [c for c in wide.columns if c not in aliases]
    long = wide.unpivot(id_names, aliases, "__name", value_col)
    names = F.create_map(*[x for a, (n, _) in zip(aliases, values) for x in (F.lit(a), F.lit(n))])
    return long.select(*id_names, names[F.col("__name")].alias(name_col), value_col)


def long_values(df: DataFrame, columns: Sequence[str], kind: str) -> DataFrame:
    """Unpivot ``columns`` into ``(column_name, value)`` rows.

    Strings stay strings; numbers become doubles (exact for 32-bit integers),
    with ``-0.0`` folded into ``0.0`` and ``NaN`` into missing. The projection
    and the name map are SQL text, one call each however wide the table.
    """
    aliases = [f"__v{i}" for i in range(len(columns))]
    exprs = []
    for a, c in zip(aliases, columns):
        q = quoted(c)
        if kind == STRING:
            exprs.append(f"CAST({q} AS STRING) AS {a}")
        else:
            exprs.append(f"CASE WHEN NOT isnan(CAST({q} AS DOUBLE)) THEN CAST({q} AS DOUBLE) + 0.0D END AS {a}")
    long = df.selectExpr(*exprs).unpivot([], aliases, "__name", "value")
    names = F.expr("map(" + ", ".join(f"'{a}', {sql_literal(c)}" for a, c in zip(aliases, columns)) + ")")
    return long.select(names[F.col("__name")].alias("column_name"), "value")


def level_counts(df: DataFrame, columns: Sequence[str], kind: str = STRING,
                 with_null: bool = True) -> DataFrame:
    """Rows per ``(column_name, value)``; the missing value is a level when
    ``with_null``."""
    if not columns:
        raise ValueError("no columns to profile")
    long = long_values(df, columns, kind)
    if not with_null:
        long = long.where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, int]:
    """Exact number of distinct non-missing values per column.

    Columns are grouped by kind and unpivoted once per kind, so the job count
    does not grow with the number of columns.
    """
    cols = list(columns) if columns is not None else df.columns
    schema = {f.name: f.dataType for f in df.schema.fields}
    out: dict[str, int] = {c: 0 for c in cols}
    for kind, members in ((STRING, [c for c in cols if isinstance(schema[c], StringType)]),
                          (NUMERIC, [c for c in cols if not isinstance(schema[c], StringType)])):
        if not members:
            continue
        counts = (level_counts(df, members, kind, with_null=False)
                  .groupBy("column_name").agg(F.count(F.lit(1)).alias("n")))
        for r in counts.collect():
            out[r["column_name"]] = int(r["n"])
    return out


def column_roles(df: DataFrame, cat_th: int = 10, car_th: int = 20,
                 exclude: Iterable[str] = (), merge_numeric_categorical: bool = False,
                 report_excluded: bool = False) -> DataFrame:
    """Role of every column from its type and number of distinct values.

    A string column is ``cat_but_car`` when it has more than ``car_th``
    distinct values, else ``cat``. Another column is ``num_but_cat`` when it
    has fewer than ``cat_th`` distinct values, else ``num``; with
    ``merge_numeric_categorical`` such a column is reported as ``cat``.
    """
    spark = df.sparkSession
    skip = list(exclude)
    cols = [c for c in df.columns if c not in skip]
    counts = distinct_counts(df, df.columns if report_excluded else cols)
    schema = {f.name: f.dataType for f in df.schema.fields}
    rows = []
    for c in df.columns:
        if c in skip:
            if report_excluded:
                rows.append((c, "excluded", counts[c]))
            continue
        n = counts[c]
        if isinstance(schema[c], StringType):
            role = "cat_but_car" if n > car_th else "cat"
        elif n < cat_th:
            role = "cat" if merge_numeric_categorical else "num_but_cat"
        else:
            role = "num"
        rows.append((c, role, n))
    return spark.createDataFrame(rows, "column_name string, role string, distinct_count bigint")


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and share per column with at least one null, ranked worst
    first, plus the table shape in every row."""
    stats = df.agg(F.count(F.lit(1)).alias("__rows"),
                   *[F.count_if(qcol(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)])
    n_cols = len(df.columns)
    long = unpivot_named(stats, [(c, F.col(f"__n{i}")) for i, c in enumerate(df.columns)],
                         ids=[F.col("__rows")], value_col="null_count")
    w = Window.orderBy(F.desc("null_count"), F.asc("column_name"))
    return (long.where(F.col("null_count") > 0)
            .select("column_name",
                    F.col("null_count").cast("bigint").alias("null_count"),
                    (F.col("null_count") / F.col("__rows")).alias("null_share"),
                    F.row_number().over(w).cast("int").alias("rank"),
                    F.col("__rows").cast("bigint").alias("total_rows"),
                    F.lit(n_cols).cast("int").alias("total_columns")))


def row_count(df: DataFrame) -> int:
    return int(df.count())


def value_counts(df: DataFrame, column: str, dropna: bool = False) -> DataFrame:
    """Count and share of each level of one column (missing is a level unless
    ``dropna``); shares are of all rows."""
    total = row_count(df)
    g = df.groupBy(qcol(column).alias("level")).agg(F.count(F.lit(1)).alias("count"))
    if dropna:
        g = g.where(F.col("level").isNotNull())
    return g.select("level", "count", (F.col("count") / F.lit(float(total))).alias("share"))


def columns_containing(df: DataFrame, string_value: str | None, numeric_value: float | None) -> DataFrame:
    """Columns holding a given text value (string columns) or number (numeric
    columns), with row counts, in one pass."""
    exprs, labels = [], []
    if string_value is not None:
        for c in string_columns(df):
            exprs.append(F.count_if(qcol(c) == F.lit(string_value)).alias(f"s::{c}"))
            labels.append((f"s::{c}", c, string_value))
    if numeric_value is not None:
        for c in numeric_columns(df):
            exprs.append(F.count_if(qcol(c) == F.lit(numeric_value)).alias(f"n::{c}"))
            labels.append((f"n::{c}", c, _num_text(numeric_value)))
    if not exprs:
        raise ValueError("give a string or a numeric value")
    row = df.agg(*exprs).collect()[0].asDict()
    out = [(c, v, int(row[k])) for k, c, v in labels if row[k] > 0]
    return df.sparkSession.createDataFrame(out, "column_name string, value string, count bigint")


def _num_text(v: float) -> str:
    return str(int(v)) if float(v).is_integer() else str(v)


def rare_report(df: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """Per column and level (missing included): rows, share of all rows, mean
    target over labelled rows of the level (none for the missing level), and
    the number of non-missing levels of the column."""
    total = row_count(df)
    long = unpivot_named(df, [(c, qcol(c).cast("string")) for c in columns],
                         ids=[qcol(target).cast("double").alias("__t")], value_col="level")
    g = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("COUNT"),
                                                 F.avg("__t").alias("__mean"))
    n_levels = (g.where(F.col("level").isNotNull()).groupBy("column_name")
                .agg(F.count(F.lit(1)).alias("n_levels")))
    return (g.join(n_levels, "column_name", "left")
            .select("column_name", "level", "COUNT",
                    (F.col("COUNT") / F.lit(float(total))).alias("RATIO"),
                    F.when(F.col("level").isNotNull(), F.col("__mean")).alias("TARGET_MEAN"),
                    F.coalesce(F.col("n_levels"), F.lit(0)).cast("bigint").alias("n_levels")))


def target_summary(df: DataFrame, target: str, column: str) -> DataFrame:
    """Per non-missing level: mean target, labelled rows, percent of all rows."""
    total = row_count(df)
    return (df.where(qcol(column).isNotNull()).groupBy(qcol(column).alias(column))
            .agg(F.avg(qcol(target)).alias("TARGET_MEAN"),
                 F.count(qcol(target)).alias("COUNT"),
                 (F.lit(100.0) * F.count(F.lit(1)) / F.lit(float(total))).alias("PERCENT")))


def category_summary(df: DataFrame, column: str, target: str) -> DataFrame:
    """Per level: rows, percent of all rows, mean target; the missing level
    appears (without a mean) only when it occurs."""
    total = row_count(df)
    return (df.groupBy(qcol(column).alias(column))
            .agg(F.count(F.lit(1)).alias("COUNT"),
                 (F.lit(100.0) * F.count(F.lit(1)) / F.lit(float(total))).alias("RATIO"),
                 F.avg(qcol(target)).alias("__m"))
            .select(column, "COUNT", "RATIO",
                    F.when(qcol(column).isNotNull(), F.col("__m")).cast("double").alias("TARGET_MEAN")))


def zero_profile(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Zero counts of numeric columns whose minimum is 0 and that are not
    two-valued."""
    cols = numeric_columns(df, exclude)
    stats = df.agg(*[F.min(qcol(c)).alias(f"min::{c}") for c in cols],
                   *[F.count_if(qcol(c) == 0).alias(f"zero::{c}") for c in cols]).collect()[0].asDict()
    candidates = [c for c in cols if stats[f"min::{c}"] is not None and stats[f"min::{c}"] == 0]
    counts = distinct_counts(df, candidates) if candidates else {}
    rows = [(c, int(stats[f"zero::{c}"]), counts[c]) for c in candidates if counts[c] != 2]
    return df.sparkSession.createDataFrame(rows, "column_name string, zero_count bigint, distinct_count bigint")


def missing_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per null pattern of ``columns`` ('1' missing, '0' present)."""
    pattern = F.concat(*[F.when(qcol(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in columns])
    return df.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("count"))


def duplicate_rows(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Distinct whole rows occurring more than once, with their number of
    copies (missing equals missing)."""
    return (df.groupBy(*[qcol(c) for c in df.columns]).agg(F.count(F.lit(1)).alias(copies_col))
            .where(F.col(copies_col) > 1))
