"""Profiling jobs over the applicant and earlier-application tables.

Each job takes ``(spark, tables_dir)``. ``*_SQL`` constants state the same
result in DuckDB SQL over views named after the tables; statements that
depend on a table's columns are generated from its declared schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.operators import cleaning, profiling, table
from riskforge.session import scratch_path
from riskforge.sources.tables import column_names, columns_of, read_table


def _q(c: str) -> str:
    return '"' + c.replace('"', '""') + '"'


def _app(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "application")


# --- shape and nulls ---------------------------------------------------------------------------


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicant table shape and null counts per column, worst first."""
    return profiling.null_profile(_app(spark, tables_dir))


def _null_profile_sql() -> str:
    cols = column_names("application")
    counts = ", ".join(f"count(*) - count({_q(c)}) AS {_q(c)}" for c in cols)
    return f"""
WITH s AS (SELECT count(*) AS __rows, {counts} FROM application),
u AS (UNPIVOT s ON COLUMNS(* EXCLUDE (__rows)) INTO NAME column_name VALUE null_count)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count, null_count / __rows AS null_share,
       CAST(row_number() OVER (ORDER BY null_count DESC, column_name ASC) AS INTEGER) AS rank,
       CAST(__rows AS BIGINT) AS total_rows, CAST({len(cols)} AS INTEGER) AS total_columns
FROM u WHERE null_count > 0
"""


NULL_PROFILE_SQL = _null_profile_sql()


# --- column roles ------------------------------------------------------------------------------


def column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role of every applicant column (key excluded) from type and distinct
    non-missing values: cat, num, num_but_cat, cat_but_car."""
    return profiling.column_roles(_app(spark, tables_dir), 10, 20, exclude=["SK_ID_CURR"])


def column_roles_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roles of earlier-application columns where low-cardinality numbers
    count as categorical; the two keys are reported as excluded."""
    prev = read_table(spark, tables_dir, "previous_application")
    return profiling.column_roles(prev, 10, 20, exclude=["SK_ID_CURR", "SK_ID_PREV"],
                                  merge_numeric_categorical=True, report_excluded=True)


def _roles_sql(tbl: str, exclude: list[str], merged: bool, report_excluded: bool) -> str:
    parts = []
    for c, t in columns_of(tbl):
        n = f"(SELECT count(DISTINCT {_q(c)}) FROM {tbl})"
        if c in exclude:
            if report_excluded:
                parts.append(f"SELECT '{c}' AS column_name, 'excluded' AS role, CAST({n} AS BIGINT) AS distinct_count")
            continue
        if t == "string":
            role = f"CASE WHEN {n} > 20 THEN 'cat_but_car' ELSE 'cat' END"
        else:
            low = "'cat'" if merged else "'num_but_cat'"
            role = f"CASE WHEN {n} < 10 THEN {low} ELSE 'num' END"
        parts.append(f"SELECT '{c}' AS column_name, {role} AS role, CAST({n} AS BIGINT) AS distinct_count")
    return "\nUNION ALL\n".join(parts)


COLUMN_ROLES_SQL = _roles_sql("application", ["SK_ID_CURR"], False, False)
COLUMN_ROLES_MERGED_SQL = _roles_sql("previous_application", ["SK_ID_CURR", "SK_ID_PREV"], True, True)


# --- level reports -----------------------------------------------------------------------------


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each organisation type, missing included."""
    return profiling.value_counts(_app(spark, tables_dir), "ORGANIZATION_TYPE")


VALUE_COUNTS_SQL = """
SELECT ORGANIZATION_TYPE AS level, count(*) AS count, count(*) / (SELECT count(*) FROM application) AS share
FROM application GROUP BY ORGANIZATION_TYPE
"""


def columns_containing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier-application columns holding the placeholder 'XNA' (text) or the
    day sentinel 365243 (numbers), with counts."""
    return profiling.columns_containing(read_table(spark, tables_dir, "previous_application"), "XNA", 365243)


def _columns_containing_sql() -> str:
    parts = []
    for c, t in columns_of("previous_application"):
        if t == "string":
            parts.append(f"SELECT '{c}' AS column_name, 'XNA' AS value, count(*) FILTER (WHERE {_q(c)} = 'XNA') AS count "
                         "FROM previous_application")
        else:
            parts.append(f"SELECT '{c}' AS column_name, '365243' AS value, count(*) FILTER (WHERE {_q(c)} = 365243) "
                         "AS count FROM previous_application")
    return "SELECT column_name, value, CAST(count AS BIGINT) AS count FROM (\n" + \
        "\nUNION ALL\n".join(parts) + "\n) WHERE count > 0"


COLUMNS_CONTAINING_SQL = _columns_containing_sql()


def rare_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text column of applicants and level: count, share and default rate."""
    app = _app(spark, tables_dir)
    return profiling.rare_report(app, "TARGET", profiling.string_columns(app))


def _rare_report_sql() -> str:
    parts = []
    for c in column_names("application", "string"):
        parts.append(f"""SELECT '{c}' AS column_name, {_q(c)} AS level, count(*) AS COUNT,
  count(*) / (SELECT count(*) FROM application) AS RATIO,
  CASE WHEN {_q(c)} IS NOT NULL THEN avg(TARGET) END AS TARGET_MEAN,
  (SELECT count(DISTINCT {_q(c)}) FROM application) AS n_levels
FROM application GROUP BY {_q(c)}""")
    return "SELECT column_name, level, CAST(COUNT AS BIGINT) AS COUNT, RATIO, TARGET_MEAN, " \
           "CAST(n_levels AS BIGINT) AS n_levels FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


RARE_REPORT_SQL = _rare_report_sql()


def target_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate, labelled count and share of all applicants per income type."""
    return profiling.target_summary(_app(spark, tables_dir), "TARGET", "NAME_INCOME_TYPE")


TARGET_SUMMARY_SQL = """
SELECT NAME_INCOME_TYPE, avg(TARGET) AS TARGET_MEAN, count(TARGET) AS COUNT,
       100.0 * count(*) / (SELECT count(*) FROM application) AS PERCENT
FROM application WHERE NAME_INCOME_TYPE IS NOT NULL GROUP BY NAME_INCOME_TYPE
"""


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, percent and default rate per occupation, with a missing row."""
    return profiling.category_summary(_app(spark, tables_dir), "OCCUPATION_TYPE", "TARGET")


CATEGORY_SUMMARY_SQL = """
SELECT OCCUPATION_TYPE, count(*) AS COUNT, 100.0 * count(*) / (SELECT count(*) FROM application) AS RATIO,
       CASE WHEN OCCUPATION_TYPE IS NOT NULL THEN avg(TARGET) END AS TARGET_MEAN
FROM application GROUP BY OCCUPATION_TYPE
"""


def zero_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero counts of numeric applicant columns whose minimum is 0 and that
    are not two-valued."""
    return profiling.zero_profile(_app(spark, tables_dir), exclude=["SK_ID_CURR", "TARGET"])


def _zero_profile_sql() -> str:
    parts = []
    for c in column_names("application", "numeric"):
        if c in ("SK_ID_CURR", "TARGET"):
            continue
        parts.append(f"SELECT '{c}' AS column_name, min({_q(c)}) AS mn, count(*) FILTER (WHERE {_q(c)} = 0) AS z, "
                     f"count(DISTINCT {_q(c)}) AS d FROM application")
    return "SELECT column_name, CAST(z AS BIGINT) AS zero_count, CAST(d AS BIGINT) AS distinct_count FROM (\n" + \
        "\nUNION ALL\n".join(parts) + "\n) WHERE mn = 0 AND d <> 2"


ZERO_PROFILE_SQL = _zero_profile_sql()

# Housing measures and external scores, in pattern order.
PATTERN_COLUMNS = [
    "APARTMENTS_AVG", "BASEMENTAREA_AVG", "YEARS_BUILD_AVG", "COMMONAREA_AVG", "ELEVATORS_AVG",
    "ENTRANCES_AVG", "FLOORSMAX_AVG", "FLOORSMIN_AVG", "LANDAREA_AVG", "LIVINGAPARTMENTS_AVG",
    "LIVINGAREA_AVG", "NONLIVINGAPARTMENTS_AVG", "NONLIVINGAREA_AVG",
    "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3",
]


def missing_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per null pattern of the housing measures and external scores."""
    return profiling.missing_patterns(_app(spark, tables_dir), PATTERN_COLUMNS)


MISSING_PATTERNS_SQL = (
    "SELECT " + " || ".join(f"CASE WHEN {c} IS NULL THEN '1' ELSE '0' END" for c in PATTERN_COLUMNS)
    + " AS pattern, count(*) AS count FROM application GROUP BY 1"
)


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment rows occurring more than once, with their number of copies."""
    return profiling.duplicate_rows(read_table(spark, tables_dir, "installments_payments"))


DUPLICATE_ROWS_SQL = (
    "SELECT *, count(*) AS copies FROM installments_payments GROUP BY ALL HAVING count(*) > 1"
)


# --- pruning decisions -------------------------------------------------------------------------


def drop_sparse_binary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicant columns that are two-valued (missing counting as a value)
    with a non-missing value under 1% of rows, and that value's share."""
    app = _app(spark, tables_dir)
    cols = [c for c in app.columns if c not in ("SK_ID_CURR", "TARGET")]
    found = cleaning.sparse_binary_columns(app, cols, 0.01)
    return spark.createDataFrame(sorted(found.items()), "column_name string, rare_share double")


def _drop_sparse_binary_sql() -> str:
    parts = []
    for c in column_names("application"):
        if c in ("SK_ID_CURR", "TARGET"):
            continue
        parts.append(f"""SELECT '{c}' AS column_name,
  (SELECT count(*) FROM (SELECT DISTINCT {_q(c)} FROM application)) AS n_values,
  (SELECT min(k) FROM (SELECT count(*) AS k FROM application WHERE {_q(c)} IS NOT NULL GROUP BY {_q(c)})) AS min_count""")
    return ("SELECT column_name, min_count / (SELECT count(*) FROM application) AS rare_share FROM (\n"
            + "\nUNION ALL\n".join(parts)
            + "\n) WHERE n_values = 2 AND min_count IS NOT NULL "
              "AND min_count / (SELECT count(*) FROM application) < 0.01")


DROP_SPARSE_BINARY_SQL = _drop_sparse_binary_sql()


def drop_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicant columns holding a single value, all-missing ones included."""
    found = cleaning.constant_columns(_app(spark, tables_dir))
    return spark.createDataFrame([(c,) for c in found], "column_name string")


DROP_CONSTANT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name FROM (SELECT count(*) AS n FROM (SELECT DISTINCT {_q(c)} FROM application)) "
    f"WHERE n = 1" for c in column_names("application"))


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of applicants with no missing value in any column."""
    return cleaning.drop_incomplete_rows(_app(spark, tables_dir)).select("SK_ID_CURR")


DROP_INCOMPLETE_ROWS_SQL = "SELECT SK_ID_CURR FROM application WHERE " + " AND ".join(
    f"{_q(c)} IS NOT NULL" for c in column_names("application"))


def narrow_types(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Smallest storage type per numeric applicant column; also writes the
    narrowed copy of the table (to ``output_dir``, by default a fresh folder
    under the session's checkpoint folder)."""
    app = _app(spark, tables_dir)
    types = table.fit_narrow_types(app)
    out = output_dir or scratch_path(spark, "application-narrow")
    table.narrow(app, types).write.mode("overwrite").parquet(out)
    return spark.createDataFrame(types, "column_name string, min_value double, max_value double, narrow_type string")


def _narrow_types_sql() -> str:
    parts = []
    for c, t in columns_of("application"):
        if t == "string":
            continue
        if t == "double":
            typ = ("CASE WHEN min(c) > -3.4028234663852886e38 AND max(c) < 3.4028234663852886e38 "
                   "THEN 'float' ELSE 'double' END")
        else:
            typ = ("CASE WHEN min(c) > -128 AND max(c) < 127 THEN 'tinyint' "
                   "WHEN min(c) > -32768 AND max(c) < 32767 THEN 'smallint' "
                   "WHEN min(c) > -2147483648 AND max(c) < 2147483647 THEN 'int' ELSE 'bigint' END")
        parts.append(f"SELECT '{c}' AS column_name, CAST(min(c) AS DOUBLE) AS min_value, "
                     f"CAST(max(c) AS DOUBLE) AS max_value, {typ} AS narrow_type "
                     f"FROM (SELECT {_q(c)} AS c FROM application) HAVING count(c) > 0")
    return "\nUNION ALL\n".join(parts)


NARROW_TYPES_SQL = _narrow_types_sql()


def describe_column(spark: SparkSession, tables_dir: str, table_name: str = "bureau.csv",
                    column: str = "CREDIT_TYPE") -> DataFrame:
    """Data-dictionary entry of one column of one source table."""
    return table.describe_column(read_table(spark, tables_dir, "column_descriptions"), table_name, column)


DESCRIBE_COLUMN_SQL = """
SELECT entry_id, "Row", Special, Description FROM column_descriptions
WHERE "Table" = 'bureau.csv' AND "Row" = 'CREDIT_TYPE'
"""


def read_limited(spark: SparkSession, tables_dir: str, n: int = 10_000) -> DataFrame:
    """The first ``n`` payment rows in a fixed order, for quick development
    runs that see the same rows every time."""
    from riskforge.sources.tables import read_limited as limited

    pays = read_table(spark, tables_dir, "installments_payments")
    order = ["SK_ID_CURR", "SK_ID_PREV", "NUM_INSTALMENT_NUMBER", "NUM_INSTALMENT_VERSION",
             "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT"]
    return limited(pays, n, order)


READ_LIMITED_SQL = """
SELECT * FROM installments_payments
ORDER BY SK_ID_CURR NULLS FIRST, SK_ID_PREV NULLS FIRST, NUM_INSTALMENT_NUMBER NULLS FIRST,
         NUM_INSTALMENT_VERSION NULLS FIRST, DAYS_INSTALMENT NULLS FIRST, DAYS_ENTRY_PAYMENT NULLS FIRST,
         AMT_INSTALMENT NULLS FIRST, AMT_PAYMENT NULLS FIRST
LIMIT 10000
"""

__all__ = [name for name in dir() if not name.startswith("_") and name not in ("os", "F")]
