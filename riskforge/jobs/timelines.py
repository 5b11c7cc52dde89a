"""What happened to loans and applicants month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskforge.sources.tables import read_table

MONTHLY_HISTORY_SQL = """
WITH entries AS (
  SELECT SK_ID_CURR, MONTHS_BALANCE AS month, SK_ID_PREV AS loan, SK_DPD AS dpd, CAST(NULL AS DOUBLE) AS balance,
         CAST(NULL AS INT) AS status, CAST(NULL AS DOUBLE) AS due, CAST(NULL AS DOUBLE) AS paid FROM pos_cash_balance
  UNION ALL SELECT SK_ID_CURR, MONTHS_BALANCE, SK_ID_PREV, SK_DPD, AMT_BALANCE, NULL, NULL, NULL FROM credit_card_balance
  UNION ALL SELECT SK_ID_CURR, MONTHS_BALANCE, NULL, NULL, NULL, TRY_CAST(STATUS AS INT), NULL, NULL
    FROM bureau_balance JOIN (SELECT DISTINCT SK_ID_BUREAU, SK_ID_CURR FROM bureau) USING (SK_ID_BUREAU)
  UNION ALL SELECT SK_ID_CURR, CAST(floor(DAYS_INSTALMENT / 30.0) AS INT), NULL, NULL, NULL, NULL, AMT_INSTALMENT, NULL
    FROM (SELECT DISTINCT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT
          FROM installments_payments)
  UNION ALL SELECT SK_ID_CURR, CAST(floor(DAYS_ENTRY_PAYMENT / 30.0) AS INT), NULL, NULL, NULL, NULL, NULL, AMT_PAYMENT
    FROM installments_payments),
months AS (
  SELECT SK_ID_CURR, month, count(DISTINCT loan) AS n_loans, max(dpd) AS max_dpd, coalesce(sum(balance), 0) AS card_balance,
         max(status) AS worst_status, coalesce(sum(due), 0) AS amt_due, coalesce(sum(paid), 0) AS amt_paid
  FROM entries WHERE SK_ID_CURR IS NOT NULL AND month IS NOT NULL GROUP BY ALL),
every AS (
  SELECT SK_ID_CURR, CAST(unnest(range(min(month), max(month) + 1)) AS INT) AS month FROM months GROUP BY SK_ID_CURR)
SELECT SK_ID_CURR, month, coalesce(n_loans, 0) AS n_loans, max_dpd, coalesce(card_balance, 0) AS card_balance, worst_status,
       coalesce(amt_due, 0) AS amt_due, coalesce(amt_paid, 0) AS amt_paid, month - coalesce(max(CASE WHEN max_dpd > 0 OR worst_status > 0 THEN month END) OVER w,
                                               first(month) OVER w - 1) AS months_clean
FROM every LEFT JOIN months USING (SK_ID_CURR, month) WINDOW w AS (PARTITION BY SK_ID_CURR ORDER BY month)
"""

ARREARS_SURVIVAL_SQL = """
WITH loans AS (
  SELECT SK_ID_PREV, coalesce(min(month) FILTER (dpd > 0), max(month)) - min(month) AS time, coalesce(max(dpd), 0) > 0 AS late
  FROM (SELECT SK_ID_PREV, MONTHS_BALANCE AS month, SK_DPD AS dpd FROM pos_cash_balance
        UNION ALL SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM credit_card_balance)
  WHERE SK_ID_PREV IS NOT NULL GROUP BY SK_ID_PREV),
typed AS (SELECT NAME_CONTRACT_TYPE AS kind, time, late FROM loans
          LEFT JOIN (SELECT DISTINCT SK_ID_PREV, NAME_CONTRACT_TYPE FROM previous_application) USING (SK_ID_PREV)),
ages AS (SELECT kind, unnest(range(0, max(time) + 1)) AS age FROM typed GROUP BY kind),
counts AS (
  SELECT a.kind, age, count(*) AS watched, count(*) FILTER (late AND time = age) AS fell
  FROM ages a JOIN typed t ON a.kind IS NOT DISTINCT FROM t.kind AND t.time >= a.age GROUP BY a.kind, age)
SELECT kind AS NAME_CONTRACT_TYPE, CAST(age AS INT) AS age_months, watched AS n_watched, fell AS n_first_arrears,
       product(1 - fell / watched) OVER (PARTITION BY kind ORDER BY age) AS share_clean FROM counts
"""


def monthly_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per applicant and month without gaps: loans, days past due, card
    balance, worst external status, amounts due and paid, and months without arrears.

    All entries are first summed up per applicant and month, so a long-running
    account costs no more than its months.
    """
    table = lambda name: read_table(spark, tables_dir, name)
    month = lambda day: F.floor(F.col(day) / 30).cast("int").alias("month")
    pays = table("installments_payments")
    credits = table("bureau").select("SK_ID_BUREAU", "SK_ID_CURR").distinct()
    instalment = ["SK_ID_PREV", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "AMT_INSTALMENT"]
    balance = [F.col("MONTHS_BALANCE").alias("month"), F.col("SK_ID_PREV").alias("loan"), F.col("SK_DPD").alias("dpd")]
    entries = table("pos_cash_balance").select("SK_ID_CURR", *balance)
    for more in (table("credit_card_balance").select("SK_ID_CURR", *balance, F.col("AMT_BALANCE").alias("balance")),
                 table("bureau_balance").join(credits, "SK_ID_BUREAU").select(
                     "SK_ID_CURR", F.col("MONTHS_BALANCE").alias("month"), F.col("STATUS").try_cast("int").alias("status")),
                 pays.select("SK_ID_CURR", *instalment).distinct().select(
                     "SK_ID_CURR", month("DAYS_INSTALMENT"), F.col("AMT_INSTALMENT").alias("due")),
                 pays.select("SK_ID_CURR", month("DAYS_ENTRY_PAYMENT"), F.col("AMT_PAYMENT").alias("paid"))):
        entries = entries.unionByName(more, allowMissingColumns=True)
    known = entries.where("SK_ID_CURR is not null and month is not null").groupBy("SK_ID_CURR", "month").agg(
        F.count_distinct("loan").alias("n_loans"), F.max("dpd").alias("max_dpd"), F.sum("balance").alias("card_balance"),
        F.max("status").alias("worst_status"), F.sum("due").alias("amt_due"), F.sum("paid").alias("amt_paid"))
    # The months up to the next one with an entry follow each known month.
    so_far = Window.partitionBy("SK_ID_CURR").orderBy("month")
    until = F.coalesce(F.lead("month").over(so_far) - 1, "month")
    late = F.max(F.when((F.col("max_dpd") > 0) | (F.col("worst_status") > 0), F.col("month"))).over(so_far)
    rows = known.withColumns({"until": until, "clean_from": F.coalesce(late, F.min("month").over(so_far) - 1)}) \
        .withColumn("at", F.explode(F.sequence("month", "until")))
    own = F.col("at") == F.col("month")
    amount = lambda c: F.coalesce(F.when(own, F.col(c)), F.lit(0)).alias(c)
    return rows.select(
        "SK_ID_CURR", F.col("at").alias("month"), amount("n_loans"), F.when(own, F.col("max_dpd")).alias("max_dpd"),
        amount("card_balance"), F.when(own, F.col("worst_status")).alias("worst_status"), amount("amt_due"), amount("amt_paid"),
        (F.col("at") - F.col("clean_from")).cast("long").alias("months_clean"))


def arrears_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contract type and age in months: loans still watched, those that
    first fall into arrears then, and the share that has stayed clean (the
    Kaplan-Meier estimate, which counts loans for as long as they were seen)."""
    rows = read_table(spark, tables_dir, "pos_cash_balance").select("SK_ID_PREV", "MONTHS_BALANCE", "SK_DPD").unionByName(
        read_table(spark, tables_dir, "credit_card_balance").select("SK_ID_PREV", "MONTHS_BALANCE", "SK_DPD"))
    late = F.min(F.when(F.col("SK_DPD") > 0, F.col("MONTHS_BALANCE")))
    loans = rows.where("SK_ID_PREV is not null").groupBy("SK_ID_PREV").agg(
        (F.coalesce(late, F.max("MONTHS_BALANCE")) - F.min("MONTHS_BALANCE")).alias("time"), late.isNotNull().alias("late"))
    kinds = read_table(spark, tables_dir, "previous_application").select("SK_ID_PREV", "NAME_CONTRACT_TYPE").distinct()
    ends = loans.join(kinds, "SK_ID_PREV", "left").groupBy("NAME_CONTRACT_TYPE", "time").agg(
        F.count("*").alias("ended"), F.count_if("late").alias("fell"))
    # From here on there is one row per contract type and month of age.
    by_age = Window.partitionBy("NAME_CONTRACT_TYPE").orderBy("time")
    before = F.coalesce(F.lag("time").over(by_age), F.lit(-1))
    watched = F.sum("ended").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ages = ends.withColumns({"n_watched": watched, "before": before}) \
        .withColumn("age_months", F.explode(F.sequence(F.col("before") + 1, F.col("time"))))
    fell = F.when(F.col("age_months") == F.col("time"), F.col("fell")).otherwise(0)
    left = 1 - F.col("n_first_arrears") / F.col("n_watched")
    aged = Window.partitionBy("NAME_CONTRACT_TYPE").orderBy("age_months")
    share = F.when(F.min(left).over(aged) > 0, F.exp(F.sum(F.ln(F.when(left > 0, left))).over(aged))).otherwise(0.0)
    return ages.withColumn("n_first_arrears", fell.cast("long")).select(
        "NAME_CONTRACT_TYPE", "age_months", "n_watched", "n_first_arrears", share.alias("share_clean"))
