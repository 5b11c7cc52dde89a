"""Cleaning and encoding jobs over the applicant, bureau and
earlier-application tables.

Each job takes ``(spark, tables_dir)``; statistics are fitted over all rows
of the table (labelled and unlabelled applicants together) and applied in
one projection. ``*_SQL`` constants restate the results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.functions import columns as fx
from riskforge.operators import cleaning, encoding
from riskforge.sources.tables import column_names, read_table

KEY = "SK_ID_CURR"
DAYS_SENTINEL = 365243

# Credit types seen too seldom to keep apart; they are merged into 'Rare'.
RARE_CREDIT_TYPES = [
    "Car loan", "Mortgage", "Microloan", "Loan for business development", "Another type of loan",
    "Unknown type of loan", "Loan for working capital replenishment",
    "Loan for purchase of shares (margin lending)", "Cash loan (non-earmarked)", "Real estate loan",
    "Loan for the purchase of equipment", "Interbank credit", "Mobile operator loan",
]
# Credit states that still carry debt; they are merged into 'Active'.
ACTIVE_LIKE = ["Sold", "Bad debt"]

# Descriptive applicant columns whose rare levels are collapsed.
DESCRIPTIVE_COLUMNS = [
    "NAME_INCOME_TYPE", "NAME_TYPE_SUITE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS",
    "NAME_HOUSING_TYPE", "OCCUPATION_TYPE", "WALLSMATERIAL_MODE", "HOUSETYPE_MODE", "ORGANIZATION_TYPE",
]
MEDIAN_COLUMNS = ["AMT_ANNUITY", "AMT_GOODS_PRICE", "EXT_SOURCE_1", "EXT_SOURCE_3", "OWN_CAR_AGE", "CNT_FAM_MEMBERS"]
MODE_COLUMNS = ["OCCUPATION_TYPE", "NAME_TYPE_SUITE", "EMERGENCYSTATE_MODE"]
FLAG_COLUMNS = ["FLAG_OWN_CAR", "FLAG_OWN_REALTY", "EMERGENCYSTATE_MODE"]
TWO_VALUED = ["NAME_CONTRACT_TYPE", "FLAG_OWN_CAR", "FLAG_OWN_REALTY"]
SCALE_COLUMNS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "EXT_SOURCE_2", "DAYS_BIRTH", "CNT_CHILDREN"]
FENCE_COLUMNS = [
    "AMT_ANNUITY", "AMT_APPLICATION", "AMT_CREDIT", "AMT_DOWN_PAYMENT", "AMT_GOODS_PRICE", "RATE_DOWN_PAYMENT",
    "CNT_PAYMENT", "DAYS_DECISION", "SELLERPLACE_AREA", "HOUR_APPR_PROCESS_START", "DAYS_FIRST_DRAWING",
    "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION", "DAYS_LAST_DUE", "DAYS_TERMINATION",
]
APPROX_FENCE_COLUMNS = FENCE_COLUMNS[:8]
CAP_COLUMNS = ["AMT_ANNUITY", "AMT_APPLICATION", "AMT_CREDIT", "AMT_GOODS_PRICE"]


def _app(spark, d):
    return read_table(spark, d, "application")


def _prev(spark, d):
    return read_table(spark, d, "previous_application")


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


# --- sentinels and flags -----------------------------------------------------------------------


def sentinel_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days employed with the 'not employed' sentinel 365243 made missing."""
    app = _app(spark, tables_dir)
    return app.select(KEY, fx.sentinel_to_null("DAYS_EMPLOYED", DAYS_SENTINEL).alias("DAYS_EMPLOYED"))


SENTINEL_TO_NULL_SQL = "SELECT SK_ID_CURR, nullif(DAYS_EMPLOYED, 365243) AS DAYS_EMPLOYED FROM application"


def yes_no_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yes/no text flags as 0/1 (a value containing a capital N is 0)."""
    app = _app(spark, tables_dir)
    return app.select(KEY, *[fx.yes_no_flag(c).alias(c) for c in FLAG_COLUMNS])


YES_NO_FLAG_SQL = "SELECT SK_ID_CURR, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN contains({c}, 'N') THEN 0 ELSE 1 END AS {c}" for c in FLAG_COLUMNS
) + " FROM application"


def recode_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rare external credit types become 'Rare'; sold and bad-debt credits
    become 'Active'."""
    bureau = read_table(spark, tables_dir, "bureau")
    return bureau.select("SK_ID_BUREAU",
                         fx.recode_levels("CREDIT_ACTIVE", ACTIVE_LIKE, "Active").alias("CREDIT_ACTIVE"),
                         fx.recode_levels("CREDIT_TYPE", RARE_CREDIT_TYPES, "Rare").alias("CREDIT_TYPE"))


RECODE_LEVELS_SQL = f"""
SELECT SK_ID_BUREAU,
       CASE WHEN CREDIT_ACTIVE IN ({_sql_list(ACTIVE_LIKE)}) THEN 'Active' ELSE CREDIT_ACTIVE END AS CREDIT_ACTIVE,
       CASE WHEN CREDIT_TYPE IN ({_sql_list(RARE_CREDIT_TYPES)}) THEN 'Rare' ELSE CREDIT_TYPE END AS CREDIT_TYPE
FROM bureau
"""


# --- imputation --------------------------------------------------------------------------------


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing applicant numbers filled with the column median (exact,
    linearly interpolated); the label is untouched."""
    app = _app(spark, tables_dir).select(KEY, *MEDIAN_COLUMNS)
    medians = cleaning.fit_medians(app, MEDIAN_COLUMNS)
    return cleaning.impute(app.select(KEY, *[F.col(c).cast("double").alias(c) for c in MEDIAN_COLUMNS]), medians)


IMPUTE_MEDIAN_SQL = "SELECT SK_ID_CURR, " + ", ".join(
    f"coalesce(CAST({c} AS DOUBLE), (SELECT quantile_cont({c}, 0.5) FROM application)) AS {c}" for c in MEDIAN_COLUMNS
) + " FROM application"


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing applicant text levels filled with the most frequent level
    (ties: smallest in byte order)."""
    app = _app(spark, tables_dir).select(KEY, *MODE_COLUMNS)
    return cleaning.impute(app, cleaning.fit_modes(app, MODE_COLUMNS))


IMPUTE_MODE_SQL = "SELECT SK_ID_CURR, " + ", ".join(
    f"coalesce({c}, (SELECT {c} FROM application WHERE {c} IS NOT NULL GROUP BY {c} "
    f"ORDER BY count(*) DESC, {c} ASC LIMIT 1)) AS {c}" for c in MODE_COLUMNS
) + " FROM application"


# --- outliers ----------------------------------------------------------------------------------


def _fence_rows(spark, fences, with_quantiles: bool) -> DataFrame:
    if with_quantiles:
        rows = [(c, a, b, lo, up) for c, (a, b, lo, up) in fences.items()]
        return spark.createDataFrame(rows, "column_name string, a double, b double, low double, up double")
    rows = [(c, lo, up) for c, (_, _, lo, up) in fences.items()]
    return spark.createDataFrame(rows, "column_name string, low double, up double")


def outlier_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier fences of earlier-application numbers from exact 1% and 99%
    quantiles (sentinels included, as stored)."""
    fences = cleaning.fit_outlier_fences(_prev(spark, tables_dir), FENCE_COLUMNS, 0.01, 0.99, exact=True)
    return _fence_rows(spark, fences, with_quantiles=False)


OUTLIER_FENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, a - 1.5 * (b - a) AS low, b + 1.5 * (b - a) AS up FROM "
    f"(SELECT quantile_cont({c}, 0.01) AS a, quantile_cont({c}, 0.99) AS b FROM previous_application)"
    for c in FENCE_COLUMNS)


def approx_outlier_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier fences from approximate 1% and 99% quantiles (bounded memory,
    rank error at most 1/10,000 of the rows)."""
    fences = cleaning.fit_outlier_fences(_prev(spark, tables_dir), APPROX_FENCE_COLUMNS, 0.01, 0.99, exact=False)
    return _fence_rows(spark, fences, with_quantiles=True)


def cap_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier-application amounts clamped to their 1%/99% outlier fences;
    missing stays missing."""
    prev = _prev(spark, tables_dir).select("SK_ID_PREV", *CAP_COLUMNS)
    fences = cleaning.fit_outlier_fences(prev, CAP_COLUMNS, 0.01, 0.99, exact=True)
    return cleaning.cap_outliers(prev, fences)


CAP_OUTLIERS_SQL = "WITH f AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.01) AS a_{c}, quantile_cont({c}, 0.99) AS b_{c}" for c in CAP_COLUMNS
) + " FROM previous_application)\nSELECT SK_ID_PREV, " + ", ".join(
    f"CASE WHEN {c} < a_{c} - 1.5 * (b_{c} - a_{c}) THEN a_{c} - 1.5 * (b_{c} - a_{c}) "
    f"WHEN {c} > b_{c} + 1.5 * (b_{c} - a_{c}) THEN b_{c} + 1.5 * (b_{c} - a_{c}) ELSE CAST({c} AS DOUBLE) END AS {c}"
    for c in CAP_COLUMNS
) + " FROM previous_application, f"


# --- rare levels and codes ---------------------------------------------------------------------


def collapse_rare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Levels under 5% of all applicants become 'Rare' in nine descriptive
    columns; missing stays missing."""
    app = _app(spark, tables_dir).select(KEY, *DESCRIPTIVE_COLUMNS)
    frequent = encoding.fit_frequent_levels(app, DESCRIPTIVE_COLUMNS, 0.05)
    return encoding.collapse_rare(app, frequent)


COLLAPSE_RARE_SQL = "SELECT SK_ID_CURR, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} IN (SELECT {c} FROM application WHERE {c} IS NOT NULL GROUP BY {c} "
    f"HAVING count(*) / (SELECT count(*) FROM application) >= 0.05) THEN {c} ELSE 'Rare' END AS {c}"
    for c in DESCRIPTIVE_COLUMNS
) + " FROM application"


def collapse_rare_auto(spark: SparkSession, tables_dir: str, threshold: float = 0.01) -> DataFrame:
    """In every text column of earlier applications, levels (missing
    included) under ``threshold`` of all rows become 'Rare'."""
    prev = _prev(spark, tables_dir)
    cols = column_names("previous_application", "string")
    prev = prev.select("SK_ID_PREV", *cols)
    frequent = encoding.fit_frequent_levels(prev, cols, threshold, null_is_level=True)
    return encoding.collapse_rare(prev, frequent, null_is_level=True)


def _collapse_rare_auto_sql(threshold: float = 0.01) -> str:
    parts = []
    for c in column_names("previous_application", "string"):
        share = f"(SELECT count(*) FROM previous_application p2 WHERE p2.{c} IS NOT DISTINCT FROM p.{c}) " \
                f"/ (SELECT count(*) FROM previous_application)"
        parts.append(f"CASE WHEN {share} < {threshold} THEN 'Rare' ELSE {c} END AS {c}")
    return "SELECT SK_ID_PREV, " + ", ".join(parts) + " FROM previous_application p"


COLLAPSE_RARE_AUTO_SQL = _collapse_rare_auto_sql()


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-valued applicant text columns coded 0..k-1 in byte order of their
    levels; missing stays missing."""
    app = _app(spark, tables_dir).select(KEY, *TWO_VALUED)
    return encoding.label_encode(app, encoding.fit_vocabularies(app, TWO_VALUED))


LABEL_ENCODE_SQL = "SELECT SK_ID_CURR, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL ELSE CAST((SELECT count(DISTINCT a2.{c}) FROM application a2 "
    f"WHERE a2.{c} < a.{c}) AS INTEGER) END AS {c}"
    for c in TWO_VALUED
) + " FROM application a"


# --- scaling -----------------------------------------------------------------------------------


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicant numbers rescaled to [0, 1] when they have more than two
    distinct values; others unchanged."""
    app = _app(spark, tables_dir).select(KEY, *SCALE_COLUMNS)
    return encoding.minmax_scale(app, encoding.fit_minmax(app, SCALE_COLUMNS))


MINMAX_SCALE_SQL = "SELECT SK_ID_CURR, " + ", ".join(
    f"CASE WHEN (SELECT count(DISTINCT {c}) FROM application) > 2 THEN "
    f"({c} - (SELECT min({c}) FROM application)) / "
    f"CAST((SELECT max({c}) FROM application) - (SELECT min({c}) FROM application) AS DOUBLE) "
    f"ELSE CAST({c} AS DOUBLE) END AS {c}" for c in SCALE_COLUMNS
) + " FROM application"


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicant numbers standardised to zero mean and unit population
    deviation (a zero deviation divides by 1)."""
    app = _app(spark, tables_dir).select(KEY, *SCALE_COLUMNS)
    return encoding.standard_scale(app, encoding.fit_standard(app, SCALE_COLUMNS))


STANDARD_SCALE_SQL = "SELECT SK_ID_CURR, " + ", ".join(
    f"({c} - (SELECT avg({c}) FROM application)) / (SELECT CASE WHEN stddev_pop({c}) = 0 THEN 1 "
    f"ELSE stddev_pop({c}) END FROM application) AS {c}" for c in SCALE_COLUMNS
) + " FROM application"


def robust_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicant numbers centred on the median and divided by the
    interquartile range (a zero range divides by 1)."""
    app = _app(spark, tables_dir).select(KEY, *SCALE_COLUMNS)
    return encoding.robust_scale(app, encoding.fit_robust(app, SCALE_COLUMNS))


ROBUST_SCALE_SQL = "SELECT SK_ID_CURR, " + ", ".join(
    f"({c} - (SELECT quantile_cont({c}, 0.5) FROM application)) / (SELECT CASE WHEN quantile_cont({c}, 0.75) "
    f"- quantile_cont({c}, 0.25) = 0 THEN 1 ELSE quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) END "
    f"FROM application) AS {c}" for c in SCALE_COLUMNS
) + " FROM application"
