"""Feature jobs: read the lending tables of a folder and build feature tables.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. Where a
job's result can be stated in plain SQL, the statement sits beside it as a
``*_SQL`` constant; it runs on DuckDB over the same tables and is used by the
tests to check the Spark plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.functions.columns import qcol
from riskforge.ml import matrix
from riskforge.operators import encoding
from riskforge.plans import applicant, balances, bureau, installments, previous
from riskforge.plans import feature_table as wide
from riskforge.sources.tables import LENDING_TABLES, read_table


def installment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per applicant, lateness, underpayment and amount aggregates over all
    instalment payments (``NEW_INSTAL_*``)."""
    return installments.installment_features(read_table(spark, tables_dir, "installments_payments"))


INSTALLMENT_FEATURES_SQL = """
WITH r AS (
  SELECT SK_ID_CURR, NUM_INSTALMENT_VERSION, DAYS_ENTRY_PAYMENT, AMT_INSTALMENT, AMT_PAYMENT,
         CASE WHEN AMT_INSTALMENT = 0 THEN
                CASE WHEN AMT_PAYMENT > 0 THEN 'inf'::DOUBLE WHEN AMT_PAYMENT < 0 THEN '-inf'::DOUBLE END
              ELSE AMT_PAYMENT / AMT_INSTALMENT END AS PERC,
         AMT_INSTALMENT - AMT_PAYMENT AS DIFF,
         CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 THEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT ELSE 0 END AS DPD,
         CASE WHEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT > 0 THEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT ELSE 0 END AS DBD
  FROM installments_payments
  WHERE SK_ID_CURR IS NOT NULL
), a AS (
  SELECT SK_ID_CURR,
         count(DISTINCT NUM_INSTALMENT_VERSION) AS NUNIQ,
         max(DPD) AS DPD_MAX, avg(DPD) AS DPD_MEAN, sum(DPD) AS DPD_SUM,
         max(DBD) AS DBD_MAX, avg(DBD) AS DBD_MEAN, sum(DBD) AS DBD_SUM,
         max(PERC) AS PERC_MAX, avg(PERC) AS PERC_MEAN, coalesce(sum(PERC), 0) AS PERC_SUM, var_samp(PERC) AS PERC_VAR,
         max(DIFF) AS DIFF_MAX, avg(DIFF) AS DIFF_MEAN, coalesce(sum(DIFF), 0) AS DIFF_SUM, var_samp(DIFF) AS DIFF_VAR,
         max(AMT_INSTALMENT) AS I_MAX, avg(AMT_INSTALMENT) AS I_MEAN, coalesce(sum(AMT_INSTALMENT), 0) AS I_SUM,
         min(AMT_PAYMENT) AS P_MIN, max(AMT_PAYMENT) AS P_MAX, avg(AMT_PAYMENT) AS P_MEAN, coalesce(sum(AMT_PAYMENT), 0) AS P_SUM,
         max(DAYS_ENTRY_PAYMENT) AS E_MAX, avg(DAYS_ENTRY_PAYMENT) AS E_MEAN, coalesce(sum(DAYS_ENTRY_PAYMENT), 0) AS E_SUM,
         count(*) AS N
  FROM r GROUP BY SK_ID_CURR
)
SELECT SK_ID_CURR,
       NUNIQ AS NEW_INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE,
       DPD_MAX AS NEW_INSTAL_NEW_DPD_MAX,
       DPD_MEAN AS NEW_INSTAL_NEW_DPD_MEAN,
       CAST(DPD_SUM AS BIGINT) AS NEW_INSTAL_NEW_DPD_SUM,
       DBD_MAX AS NEW_INSTAL_NEW_DBD_MAX,
       DBD_MEAN AS NEW_INSTAL_NEW_DBD_MEAN,
       CAST(DBD_SUM AS BIGINT) AS NEW_INSTAL_NEW_DBD_SUM,
       CASE WHEN isfinite(PERC_MAX) THEN PERC_MAX END AS NEW_INSTAL_NEW_PAYMENT_PERC_MAX,
       CASE WHEN isfinite(PERC_MEAN) THEN PERC_MEAN END AS NEW_INSTAL_NEW_PAYMENT_PERC_MEAN,
       CASE WHEN isfinite(PERC_SUM) THEN PERC_SUM END AS NEW_INSTAL_NEW_PAYMENT_PERC_SUM,
       CASE WHEN isfinite(PERC_VAR) THEN PERC_VAR END AS NEW_INSTAL_NEW_PAYMENT_PERC_VAR,
       DIFF_MAX AS NEW_INSTAL_NEW_PAYMENT_DIFF_MAX,
       DIFF_MEAN AS NEW_INSTAL_NEW_PAYMENT_DIFF_MEAN,
       DIFF_SUM AS NEW_INSTAL_NEW_PAYMENT_DIFF_SUM,
       DIFF_VAR AS NEW_INSTAL_NEW_PAYMENT_DIFF_VAR,
       I_MAX AS NEW_INSTAL_AMT_INSTALMENT_MAX,
       I_MEAN AS NEW_INSTAL_AMT_INSTALMENT_MEAN,
       I_SUM AS NEW_INSTAL_AMT_INSTALMENT_SUM,
       P_MIN AS NEW_INSTAL_AMT_PAYMENT_MIN,
       P_MAX AS NEW_INSTAL_AMT_PAYMENT_MAX,
       P_MEAN AS NEW_INSTAL_AMT_PAYMENT_MEAN,
       P_SUM AS NEW_INSTAL_AMT_PAYMENT_SUM,
       E_MAX AS NEW_INSTAL_DAYS_ENTRY_PAYMENT_MAX,
       E_MEAN AS NEW_INSTAL_DAYS_ENTRY_PAYMENT_MEAN,
       CAST(E_SUM AS BIGINT) AS NEW_INSTAL_DAYS_ENTRY_PAYMENT_SUM,
       N AS NEW_INSTAL_COUNT
FROM a
"""


# --- lending feature pipelines -----------------------------------------------------------------

def lending_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The seven raw lending tables of a folder, by name."""
    return {name: read_table(spark, tables_dir, name) for name in LENDING_TABLES}


def applicant_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned applicants with 18 derived features, rare levels collapsed,
    text encoded and numbers min-max scaled."""
    return applicant.applicant_features(read_table(spark, tables_dir, "application"))


def baseline_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control feature set: median/mode imputation and one-hot coding only."""
    return applicant.baseline_features(read_table(spark, tables_dir, "application"))


def bureau_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per applicant: overall, active-only and closed-only aggregates of
    external credits with their monthly status history."""
    return bureau.bureau_features(read_table(spark, tables_dir, "bureau"),
                                  read_table(spark, tables_dir, "bureau_balance"))


def card_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per applicant: card usage ratios and five statistics of every card column."""
    return balances.card_features(read_table(spark, tables_dir, "credit_card_balance"))


def pos_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per applicant: point-of-sale loan progress aggregates and the
    not-completed-on-time flag."""
    return balances.pos_features(read_table(spark, tables_dir, "pos_cash_balance"))


def previous_application_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per applicant: capped, encoded and pruned aggregates of earlier
    applications with five derived ratios."""
    return previous.previous_application_features(read_table(spark, tables_dir, "previous_application"))


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide, rescaled row per applicant from all seven tables."""
    return wide.feature_table(lending_tables(spark, tables_dir))


# Earlier-application columns coded by the one_hot job.
ONE_HOT_COLUMNS = ["NAME_CONTRACT_STATUS", "NAME_PAYMENT_TYPE", "CHANNEL_TYPE", "NAME_CLIENT_TYPE"]


def one_hot(spark: SparkSession, tables_dir: str, columns: list[str] | None = None, drop_first: bool = True,
            nan_column: bool = True) -> DataFrame:
    """Earlier applications with listed text columns replaced by 0/1
    indicators (drop-first and a missing indicator by default)."""
    prev = read_table(spark, tables_dir, "previous_application")
    cols = columns or ONE_HOT_COLUMNS
    coded = previous.one_hot_previous(prev.select("SK_ID_PREV", *cols), cols, drop_first, nan_column)
    return coded


def one_hot_auto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot codes every text column of the card and point-of-sale tables
    and reports the new columns: table, source column, level, name and the
    number of rows that have the level."""
    rows = []
    for name in ("credit_card_balance", "pos_cash_balance"):
        df = read_table(spark, tables_dir, name)
        text = encoding.string_columns_of(df)
        vocab = encoding.fit_vocabularies(df, text)
        coded, new = encoding.one_hot(df, vocab, drop_first=False, nan_column=True)
        totals = coded.agg(*[F.sum(qcol(c)) for c in new]).first() if new else ()
        sources = [(c, level) for c in text
                   for _, level in encoding.one_hot_names(c, vocab[c], drop_first=False, nan_column=True)]
        rows += [(name, c, level, column, n or 0) for (c, level), column, n in zip(sources, new, totals)]
    return spark.createDataFrame(rows, "table_name string, source_column string, level string, new_column string, "
                                       "n_rows bigint")


def model_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table as a model matrix: sanitised names, missing values
    -1, key and label aside, and ``part`` telling training rows ('train',
    labelled) from rows to score ('score')."""
    m = matrix.model_matrix(wide.feature_table(lending_tables(spark, tables_dir)))
    return m.frame.withColumn("part", F.when(F.col(m.label).isNotNull(), F.lit("train")).otherwise(F.lit("score")))
