"""External credit history: monthly statuses per credit, then credits per
applicant.

The monthly table is rolled up per credit first (status counts and two
lateness scores), attached to each credit, and the credits are rolled up per
applicant in one aggregation that also computes the active-only and
closed-only figures with conditional aggregates, instead of two extra passes
and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.functions.columns import finite_ratio, guarded_ratio, mean_interval, qcol, recode_levels
from riskforge.operators.rollup import (aggregate_by_spec, category_shares, finite_or_null,
                                        segment_aggregates, spec_columns)

# Credit types seen too seldom to keep apart; they are merged into 'Rare'.
RARE_CREDIT_TYPES = [
    "Car loan", "Mortgage", "Microloan", "Loan for business development", "Another type of loan",
    "Unknown type of loan", "Loan for working capital replenishment",
    "Loan for purchase of shares (margin lending)", "Cash loan (non-earmarked)", "Real estate loan",
    "Loan for the purchase of equipment", "Interbank credit", "Mobile operator loan",
]
# Credit states that still carry debt; they count as 'Active'.
ACTIVE_LIKE = ["Sold", "Bad debt"]


def status_history_features(balance: DataFrame) -> DataFrame:
    """Per credit: months reported, counts and shares of statuses 0, C and X,
    ``NEW_STATUS_SCORE = s1 + s2^2 + s3^3 + s4^4 + s5^5`` and
    ``NEW_CRITICAL_STATUS = s3 + 2*s4 + 3*s5`` (``sK`` = months in status K).
    Every row counts, repeats included; statuses compare exactly."""
    s = {k: F.count_if(F.col("STATUS") == F.lit(k)) for k in ("0", "1", "2", "3", "4", "5", "C", "X")}
    g = balance.where(F.col("SK_ID_BUREAU").isNotNull()).groupBy("SK_ID_BUREAU").agg(
        F.count(F.lit(1)).alias("MONTHS_BALANCE_COUNT"),
        *[s[k].alias(f"__s{k}") for k in s])
    n = F.col("MONTHS_BALANCE_COUNT").cast("double")

    def p(k: str, e: int):
        x = F.col(f"__s{k}")
        out = x
        for _ in range(e - 1):
            out = out * x
        return out

    return g.select(
        "SK_ID_BUREAU", "MONTHS_BALANCE_COUNT",
        F.col("__s0").alias("STATUS_0_SUM"), (F.col("__s0") / n).alias("STATUS_0_MEAN"),
        F.col("__sC").alias("STATUS_C_SUM"), (F.col("__sC") / n).alias("STATUS_C_MEAN"),
        F.col("__sX").alias("STATUS_X_SUM"), (F.col("__sX") / n).alias("STATUS_X_MEAN"),
        (p("1", 1) + p("2", 2) + p("3", 3) + p("4", 4) + p("5", 5)).alias("NEW_STATUS_SCORE"),
        (F.col("__s3") + F.lit(2) * F.col("__s4") + F.lit(3) * F.col("__s5")).alias("NEW_CRITICAL_STATUS"))


# Aggregates over all credits of an applicant (prefix BB_).
OVERALL_SPEC = {
    "SK_ID_CURR": ["count"],
    "DAYS_CREDIT": ["min", "max", "mean", "var"],
    "CREDIT_DAY_OVERDUE": ["sum", "mean", "max"],
    "DAYS_CREDIT_ENDDATE": ["max", "min", "mean"],
    "DAYS_ENDDATE_FACT": ["max", "mean"],
    "AMT_CREDIT_MAX_OVERDUE": ["mean", "max"],
    "CNT_CREDIT_PROLONG": ["sum", "mean", "max", "min"],
    "AMT_CREDIT_SUM": ["sum", "mean", "max", "min"],
    "AMT_CREDIT_SUM_DEBT": ["sum", "mean", "max"],
    "AMT_CREDIT_SUM_LIMIT": ["sum", "mean", "max"],
    "AMT_CREDIT_SUM_OVERDUE": ["sum", "mean"],
    "DAYS_CREDIT_UPDATE": ["mean"],
    "AMT_ANNUITY": ["max", "mean"],
    "MONTHS_BALANCE_COUNT": ["sum"],
    "STATUS_0_SUM": ["sum"],
    "STATUS_0_MEAN": ["mean"],
    "STATUS_C_SUM": ["sum"],
    "STATUS_C_MEAN": ["mean"],
    "NEW_STATUS_SCORE": ["sum"],
    "NEW_CRITICAL_STATUS": ["sum"],
}
# Aggregates over the active and over the closed credits
# (prefixes BB_NEW_ACTIVE_ and BB_NEW_CLOSED_).
SEGMENT_SPEC = {
    "DAYS_CREDIT": ["min", "max", "mean", "var"],
    "DAYS_CREDIT_ENDDATE": ["min", "max", "mean"],
    "DAYS_CREDIT_UPDATE": ["mean"],
    "CREDIT_DAY_OVERDUE": ["sum", "max", "mean"],
    "AMT_CREDIT_MAX_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM": ["max", "mean", "sum"],
    "AMT_CREDIT_SUM_DEBT": ["max", "mean", "sum"],
    "AMT_CREDIT_SUM_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM_LIMIT": ["mean", "sum"],
    "AMT_ANNUITY": ["max", "mean"],
    "CNT_CREDIT_PROLONG": ["sum"],
}
CREDIT_ACTIVE_LEVELS = ["Active", "Closed"]
CREDIT_TYPE_LEVELS = ["Rare", "Consumer credit", "Credit card"]


def bureau_features(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """One row per applicant with external-credit aggregates: overall
    (``BB_*``), active only (``BB_NEW_ACTIVE_*``) and closed only
    (``BB_NEW_CLOSED_*``), level shares, and four derived ratios."""
    return credit_features(bureau, status_history_features(balance))


def credit_features(bureau: DataFrame, per_credit: DataFrame) -> DataFrame:
    """``bureau_features`` from the status features of each credit."""
    credits = bureau.drop("CREDIT_CURRENCY").join(per_credit, "SK_ID_BUREAU", "left").select(
        "*",
        recode_levels("CREDIT_TYPE", RARE_CREDIT_TYPES, "Rare").alias("__type"),
        recode_levels("CREDIT_ACTIVE", ACTIVE_LIKE, "Active").alias("__active"))
    credits = credits.drop("CREDIT_TYPE", "CREDIT_ACTIVE") \
        .withColumnsRenamed({"__type": "CREDIT_TYPE", "__active": "CREDIT_ACTIVE"})
    extra = (category_shares("CREDIT_ACTIVE", CREDIT_ACTIVE_LEVELS, "BB_")
             + category_shares("CREDIT_TYPE", CREDIT_TYPE_LEVELS, "BB_")
             + segment_aggregates(F.col("CREDIT_ACTIVE") == "Active", SEGMENT_SPEC, "BB_NEW_ACTIVE_")
             + segment_aggregates(F.col("CREDIT_ACTIVE") == "Closed", SEGMENT_SPEC, "BB_NEW_CLOSED_"))
    agg = aggregate_by_spec(credits, "SK_ID_CURR", OVERALL_SPEC, "BB_", extra=extra)
    overall = [name for _, _, name in spec_columns(OVERALL_SPEC, "BB_")]
    shares = [f"BB_{c}_{lv}_{f}" for c, levels in (("CREDIT_ACTIVE", CREDIT_ACTIVE_LEVELS),
                                                   ("CREDIT_TYPE", CREDIT_TYPE_LEVELS))
              for lv in levels for f in ("SUM", "MEAN")]
    active = [name for _, _, name in spec_columns(SEGMENT_SPEC, "BB_NEW_ACTIVE_")]
    closed = [name for _, _, name in spec_columns(SEGMENT_SPEC, "BB_NEW_CLOSED_")]
    derived = [
        mean_interval("BB_DAYS_CREDIT_MIN", "BB_DAYS_CREDIT_MAX", "BB_SK_ID_CURR_COUNT")
        .alias("BB_NEW_DAYS_CREDIT_RANGE"),
        guarded_ratio("BB_AMT_CREDIT_SUM_OVERDUE_SUM", "BB_AMT_CREDIT_SUM_SUM").alias("BB_NEW_RATIO_AMTSUM_AMTOVERDUE"),
        guarded_ratio("BB_AMT_CREDIT_SUM_DEBT_SUM", "BB_AMT_CREDIT_SUM_SUM").alias("BB_NEW_RATIO_AMTSUM_AMTDEBT"),
        finite_ratio("BB_AMT_CREDIT_SUM_OVERDUE_SUM", "BB_AMT_CREDIT_SUM_DEBT_SUM").alias("BB_NEW_RATIO_OVERDUE_AMTDEBT"),
    ]
    out = agg.select("SK_ID_CURR", *[qcol(c) for c in overall + shares], *derived,
                     *[qcol(c) for c in active + closed])
    return finite_or_null(out)
