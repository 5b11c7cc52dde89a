"""Reporting jobs that combine the history tables with applicants, and the
validated load of the raw tables.

Every combination aggregates the large side per key before joining, so a hot
key is absorbed by partial aggregation and the joins see at most one row per
key on each side.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskforge.plans import applicant, bureau
from riskforge.session import scratch_path
from riskforge.sources.tables import LENDING_TABLES, read_table

KEY = "SK_ID_CURR"


def status_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bureau credit: status counts and shares and two lateness scores."""
    return bureau.status_history_features(read_table(spark, tables_dir, "bureau_balance"))


STATUS_HISTORY_FEATURES_SQL = """
WITH s AS (
  SELECT SK_ID_BUREAU, count(*) AS n,
         count(*) FILTER (WHERE STATUS = '0') AS s0, count(*) FILTER (WHERE STATUS = '1') AS s1,
         count(*) FILTER (WHERE STATUS = '2') AS s2, count(*) FILTER (WHERE STATUS = '3') AS s3,
         count(*) FILTER (WHERE STATUS = '4') AS s4, count(*) FILTER (WHERE STATUS = '5') AS s5,
         count(*) FILTER (WHERE STATUS = 'C') AS sc, count(*) FILTER (WHERE STATUS = 'X') AS sx
  FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL GROUP BY SK_ID_BUREAU)
SELECT SK_ID_BUREAU, n AS MONTHS_BALANCE_COUNT,
       s0 AS STATUS_0_SUM, s0 / n AS STATUS_0_MEAN, sc AS STATUS_C_SUM, sc / n AS STATUS_C_MEAN,
       sx AS STATUS_X_SUM, sx / n AS STATUS_X_MEAN,
       CAST(s1 + s2 * s2 + s3 * s3 * s3 + s4 * s4 * s4 * s4 + s5 * s5 * s5 * s5 * s5 AS BIGINT) AS NEW_STATUS_SCORE,
       CAST(s3 + 2 * s4 + 3 * s5 AS BIGINT) AS NEW_CRITICAL_STATUS
FROM s
"""


def compact_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unscaled applicant features for the compact scoring model."""
    return applicant.compact_features(read_table(spark, tables_dir, "application"))


COMPACT_FEATURES_SQL = """
WITH c AS (
  SELECT SK_ID_CURR, TARGET, AMT_ANNUITY, AMT_CREDIT, nullif(DAYS_EMPLOYED, 365243) AS DAYS_EMPLOYED,
         EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, DAYS_BIRTH / 365.0 AS age,
         nullif(DAYS_LAST_PHONE_CHANGE, 0) AS DAYS_LAST_PHONE_CHANGE, AMT_GOODS_PRICE, DAYS_ID_PUBLISH
  FROM application WHERE CODE_GENDER IS DISTINCT FROM 'XNA'),
r AS (
  SELECT *, CASE WHEN AMT_CREDIT <> 0 THEN AMT_ANNUITY / AMT_CREDIT END AS a,
         CASE WHEN EXT_SOURCE_3 <> 0 THEN EXT_SOURCE_2 / EXT_SOURCE_3 END AS e,
         CASE WHEN age <> 0 THEN EXT_SOURCE_1 / age END AS b,
         CASE WHEN age <> 0 THEN DAYS_EMPLOYED / age END AS w
  FROM c)
SELECT SK_ID_CURR, TARGET,
       CASE WHEN isfinite(a) THEN a END AS NEW_ANNUITY_OVER_CREDIT, DAYS_EMPLOYED,
       CASE WHEN isfinite(e) THEN e END AS NEW_EXT_1, EXT_SOURCE_2,
       CASE WHEN isfinite(b) THEN b END AS NEW_EXT1_TO_BIRTH_RATIO, DAYS_LAST_PHONE_CHANGE,
       AMT_GOODS_PRICE, AMT_CREDIT, DAYS_ID_PUBLISH,
       CASE WHEN isfinite(w) THEN w END AS NEW_AGE_OVER_WORK
FROM r
"""


def payment_behaviour_by_income_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lateness and default rate of applicants grouped by income type."""
    pays = read_table(spark, tables_dir, "installments_payments")
    app = read_table(spark, tables_dir, "application").select(KEY, "NAME_INCOME_TYPE", "TARGET")
    diff = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    per_key = pays.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(diff > 0).alias("__late"),
        F.sum(F.greatest(diff, F.lit(0))).alias("__days"))
    joined = app.join(per_key, KEY, "left")
    g = joined.groupBy("NAME_INCOME_TYPE").agg(
        F.count(F.lit(1)).alias("n_applicants"),
        F.count_if(F.col("__n") > 0).alias("n_with_payments"),
        F.coalesce(F.sum("__n"), F.lit(0)).alias("n_payments"),
        F.sum("__late").alias("__late"), F.sum("__days").alias("__days"),
        F.avg(F.col("TARGET").cast("double")).alias("default_rate"))
    n = F.col("n_payments").cast("double")
    return g.select("NAME_INCOME_TYPE", "n_applicants", "n_with_payments", F.col("n_payments").cast("bigint"),
                    F.try_divide(F.col("__late").cast("double"), n).alias("late_share"),
                    F.try_divide(F.coalesce(F.col("__days"), F.lit(0)).cast("double"), n).alias("mean_days_late"),
                    "default_rate")


PAYMENT_BEHAVIOUR_BY_INCOME_TYPE_SQL = """
WITH p AS (
  SELECT SK_ID_CURR, count(*) AS n,
         count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT) AS late,
         sum(CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 THEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT ELSE 0 END)
           AS days
  FROM installments_payments WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR)
SELECT a.NAME_INCOME_TYPE, count(*) AS n_applicants, count(*) FILTER (WHERE p.n > 0) AS n_with_payments,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS n_payments,
       CASE WHEN coalesce(sum(p.n), 0) > 0 THEN sum(p.late) / sum(p.n) END AS late_share,
       CASE WHEN coalesce(sum(p.n), 0) > 0 THEN coalesce(sum(p.days), 0) / sum(p.n) END AS mean_days_late,
       avg(a.TARGET) AS default_rate
FROM application a LEFT JOIN p ON a.SK_ID_CURR = p.SK_ID_CURR
GROUP BY a.NAME_INCOME_TYPE
"""


def top_exposed_applicants(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` applicants with the largest debt on active external credits
    (Active, Sold or Bad debt), with their label."""
    b = read_table(spark, tables_dir, "bureau")
    active = b.where(F.col("CREDIT_ACTIVE").isin("Active", *bureau.ACTIVE_LIKE) & F.col(KEY).isNotNull())
    per_key = active.groupBy(KEY).agg(F.coalesce(F.sum("AMT_CREDIT_SUM_DEBT"), F.lit(0.0)).alias("active_debt"),
                                      F.count(F.lit(1)).alias("n_active"))
    top = per_key.orderBy(F.desc("active_debt"), F.asc(KEY)).limit(k)
    labels = read_table(spark, tables_dir, "application").select(KEY, "TARGET")
    # ``top`` holds at most k rows, and so do their labels: both are safe to broadcast.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("active_debt"), F.asc(KEY))))
    own = F.broadcast(labels.join(F.broadcast(top.select(KEY)), KEY, "left_semi"))
    return ranked.join(own, KEY, "left").select(
        F.col("rank").cast("int"), KEY, "active_debt", "n_active", "TARGET")


TOP_EXPOSED_APPLICANTS_SQL = """
WITH d AS (
  SELECT SK_ID_CURR, coalesce(sum(AMT_CREDIT_SUM_DEBT), 0.0) AS active_debt, count(*) AS n_active
  FROM bureau WHERE CREDIT_ACTIVE IN ('Active', 'Sold', 'Bad debt') AND SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR),
t AS (SELECT *, row_number() OVER (ORDER BY active_debt DESC, SK_ID_CURR ASC) AS rank FROM d)
SELECT CAST(t.rank AS INTEGER) AS rank, t.SK_ID_CURR, t.active_debt, t.n_active, a.TARGET
FROM t LEFT JOIN application a ON a.SK_ID_CURR = t.SK_ID_CURR WHERE t.rank <= 100
"""


def default_rate_by_worst_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate of applicants by the worst monthly status (0..5) ever
    reported on any of their external credits; 'none' without one."""
    bb = read_table(spark, tables_dir, "bureau_balance")
    per_credit = bb.where(F.col("STATUS").isin("0", "1", "2", "3", "4", "5")).groupBy("SK_ID_BUREAU") \
        .agg(F.max("STATUS").alias("__worst"))
    b = read_table(spark, tables_dir, "bureau").select(KEY, "SK_ID_BUREAU")
    per_key = b.join(per_credit, "SK_ID_BUREAU", "inner").groupBy(KEY).agg(F.max("__worst").alias("__worst"))
    app = read_table(spark, tables_dir, "application").select(KEY, "TARGET")
    joined = app.join(per_key, KEY, "left").withColumn("worst_status", F.coalesce("__worst", F.lit("none")))
    return joined.groupBy("worst_status").agg(
        F.count(F.lit(1)).alias("n_applicants"), F.count("TARGET").alias("n_labelled"),
        F.avg(F.col("TARGET").cast("double")).alias("default_rate"))


DEFAULT_RATE_BY_WORST_STATUS_SQL = """
WITH c AS (SELECT SK_ID_BUREAU, max(STATUS) AS w FROM bureau_balance
           WHERE STATUS IN ('0','1','2','3','4','5') GROUP BY SK_ID_BUREAU),
k AS (SELECT b.SK_ID_CURR, max(c.w) AS w FROM bureau b JOIN c ON b.SK_ID_BUREAU = c.SK_ID_BUREAU GROUP BY b.SK_ID_CURR)
SELECT coalesce(k.w, 'none') AS worst_status, count(*) AS n_applicants, count(a.TARGET) AS n_labelled,
       avg(a.TARGET) AS default_rate
FROM application a LEFT JOIN k ON a.SK_ID_CURR = k.SK_ID_CURR GROUP BY 1
"""


def approx_previous_loan_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct earlier loans per applicant over all payment rows
    and the exact row count. The sketches start small, so that an applicant
    with few loans costs little in the shuffle."""
    pays = read_table(spark, tables_dir, "installments_payments")
    return pays.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("SK_ID_PREV", F.lit(12))).alias("n_loans"),
        F.count(F.lit(1)).alias("n_rows"))


def status_roll_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often external credits move from one monthly status to the next
    month's: moves and their share of all moves out of a status."""
    months = read_table(spark, tables_dir, "bureau_balance").select("SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS") \
        .where(F.col("SK_ID_BUREAU").isNotNull()).distinct()
    later = months.select("SK_ID_BUREAU", (F.col("MONTHS_BALANCE") - 1).alias("MONTHS_BALANCE"),
                          F.col("STATUS").alias("to_status"))
    moves = months.join(later, ["SK_ID_BUREAU", "MONTHS_BALANCE"]) \
        .groupBy(F.col("STATUS").alias("from_status"), "to_status").agg(F.count(F.lit(1)).alias("n_moves"))
    out_of = Window.partitionBy("from_status")  # over one row per pair of statuses
    return moves.withColumn("share", F.col("n_moves") / F.sum("n_moves").over(out_of))


STATUS_ROLL_RATES_SQL = """
WITH m AS (SELECT DISTINCT SK_ID_BUREAU, MONTHS_BALANCE, STATUS FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL),
n AS (SELECT a.STATUS AS from_status, b.STATUS AS to_status, count(*) AS n_moves
      FROM m a JOIN m b ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1 GROUP BY 1, 2)
SELECT from_status, to_status, n_moves, n_moves / sum(n_moves) OVER (PARTITION BY from_status) AS share FROM n
"""


# --- validated load ----------------------------------------------------------------------------

# Own key and (parent table, parent key) per raw table.
TABLE_KEYS = {
    "application": ("SK_ID_CURR", None),
    "bureau": ("SK_ID_BUREAU", ("application", "SK_ID_CURR")),
    "bureau_balance": ("SK_ID_BUREAU", ("bureau", "SK_ID_BUREAU")),
    "previous_application": ("SK_ID_PREV", ("application", "SK_ID_CURR")),
    "pos_cash_balance": ("SK_ID_PREV", ("previous_application", "SK_ID_PREV")),
    "credit_card_balance": ("SK_ID_PREV", ("previous_application", "SK_ID_PREV")),
    "installments_payments": ("SK_ID_PREV", ("previous_application", "SK_ID_PREV")),
}


def classify_rows(df: DataFrame, own_key: str, parent_keys: DataFrame | None, parent_key: str | None) -> DataFrame:
    """Add ``__reason``: 'null_key', 'orphan' (parent key missing or absent
    from the parent) or null for an accepted row."""
    if parent_keys is None:
        return df.withColumn("__reason", F.when(F.col(own_key).isNull(), F.lit("null_key")))
    found = parent_keys.select(F.col(parent_key).alias("__pk")).where(F.col("__pk").isNotNull()).distinct() \
        .withColumn("__found", F.lit(True))
    joined = df.join(found, df[parent_key] == found["__pk"], "left")
    reason = (F.when(F.col(own_key).isNull(), F.lit("null_key"))
              .when(F.col("__found").isNull(), F.lit("orphan")))
    return joined.select(*[df[c] for c in df.columns], reason.alias("__reason"))


def validate_and_load_tables(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read the seven raw tables with their declared schemas, check keys and
    parents, write accepted rows and quarantined rows (with a reason) per
    table under ``output_dir``, and report counts per table."""
    out_root = output_dir or scratch_path(spark, "validated")
    reports = []
    for name in LENDING_TABLES:
        df = read_table(spark, tables_dir, name)
        own, parent = TABLE_KEYS[name]
        parent_df = read_table(spark, tables_dir, parent[0]) if parent else None
        path = scratch_path(spark, f"classified-{name}")
        classify_rows(df, own, parent_df, parent[1] if parent else None).write.parquet(path)
        classified = spark.read.parquet(path)
        classified.where(F.col("__reason").isNull()).drop("__reason") \
            .write.mode("overwrite").parquet(os.path.join(out_root, "accepted", name))
        classified.where(F.col("__reason").isNotNull()).withColumnRenamed("__reason", "reason") \
            .write.mode("overwrite").parquet(os.path.join(out_root, "quarantine", name))
        counts = classified.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("__reason") == "null_key").alias("rows_null_key"),
            F.count_if(F.col("__reason") == "orphan").alias("rows_orphan"))
        dups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")) \
            .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("rows_duplicate"))
        c = counts.collect()[0]
        d = dups.collect()[0]
        reports.append((name, int(c.rows_read), int(c.rows_null_key), int(d.rows_duplicate), int(c.rows_orphan),
                        int(c.rows_read) - int(c.rows_null_key) - int(c.rows_orphan)))
    return spark.createDataFrame(reports, "table_name string, rows_read bigint, rows_null_key bigint, "
                                          "rows_duplicate bigint, rows_orphan bigint, rows_accepted bigint")


def _validate_sql() -> str:
    parts = []
    for name, (own, parent) in TABLE_KEYS.items():
        dup = f"(SELECT coalesce(sum(n - 1), 0) FROM (SELECT *, count(*) AS n FROM {name} GROUP BY ALL))"
        if parent:
            ptab, pkey = parent
            orphan = (f"(SELECT count(*) FROM {name} t WHERE t.{own} IS NOT NULL AND (t.{pkey} IS NULL OR NOT EXISTS "
                      f"(SELECT 1 FROM {ptab} p WHERE p.{pkey} = t.{pkey})))")
        else:
            orphan = "0"
        parts.append(f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read, "
                     f"(SELECT count(*) FROM {name} WHERE {own} IS NULL) AS rows_null_key, "
                     f"CAST({dup} AS BIGINT) AS rows_duplicate, CAST({orphan} AS BIGINT) AS rows_orphan")
    return ("SELECT table_name, rows_read, rows_null_key, rows_duplicate, rows_orphan, "
            "rows_read - rows_null_key - rows_orphan AS rows_accepted FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)")


VALIDATE_AND_LOAD_TABLES_SQL = _validate_sql()

SQL_CASES = [
    (status_history_features, STATUS_HISTORY_FEATURES_SQL),
    (compact_features, COMPACT_FEATURES_SQL),
    (payment_behaviour_by_income_type, PAYMENT_BEHAVIOUR_BY_INCOME_TYPE_SQL),
    (top_exposed_applicants, TOP_EXPOSED_APPLICANTS_SQL),
    (default_rate_by_worst_status, DEFAULT_RATE_BY_WORST_STATUS_SQL),
    (validate_and_load_tables, VALIDATE_AND_LOAD_TABLES_SQL),
    (status_roll_rates, STATUS_ROLL_RATES_SQL),
]
