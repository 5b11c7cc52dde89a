"""Instalment payment behaviour per applicant: how late and how short they pay.

Per payment row the plan derives the paid share of the instalment, the
shortfall, and the days paid late (``NEW_DPD``) or early (``NEW_DBD``); then
one aggregation per applicant produces the ``NEW_INSTAL_*`` features.

Division follows IEEE rules (``x/0`` is infinite, ``0/0`` missing), so one
infinite paid share makes its applicant's max, mean, sum and variance
non-finite, while a finite minimum survives; every non-finite result is
turned into missing at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.functions.columns import positive_part, ratio
from riskforge.operators.rollup import aggregate_by_spec, finite_or_null

KEY = "SK_ID_CURR"
PREFIX = "NEW_INSTAL_"

# Aggregates per derived or input column, in output order.
SPEC: dict[str, list[str]] = {
    "NUM_INSTALMENT_VERSION": ["nunique"],
    "NEW_DPD": ["max", "mean", "sum"],
    "NEW_DBD": ["max", "mean", "sum"],
    "NEW_PAYMENT_PERC": ["max", "mean", "sum", "var"],
    "NEW_PAYMENT_DIFF": ["max", "mean", "sum", "var"],
    "AMT_INSTALMENT": ["max", "mean", "sum"],
    "AMT_PAYMENT": ["min", "max", "mean", "sum"],
    "DAYS_ENTRY_PAYMENT": ["max", "mean", "sum"],
}


def payment_rows(payments: DataFrame) -> DataFrame:
    """Per-row lateness and underpayment measures."""
    return payments.select(
        KEY,
        "NUM_INSTALMENT_VERSION",
        "DAYS_ENTRY_PAYMENT",
        "AMT_INSTALMENT",
        "AMT_PAYMENT",
        ratio("AMT_PAYMENT", "AMT_INSTALMENT", on_zero="ieee").alias("NEW_PAYMENT_PERC"),
        (F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT")).alias("NEW_PAYMENT_DIFF"),
        positive_part(F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")).alias("NEW_DPD"),
        positive_part(F.col("DAYS_INSTALMENT") - F.col("DAYS_ENTRY_PAYMENT")).alias("NEW_DBD"),
    )


def installment_features(payments: DataFrame) -> DataFrame:
    """One row per applicant with ``NEW_INSTAL_*`` aggregates and the row count.

    Every payment row counts, repeated rows included.
    """
    rows = payment_rows(payments)
    agg = aggregate_by_spec(rows, KEY, SPEC, PREFIX,
                            extra=[F.count(F.lit(1)).alias(f"{PREFIX}COUNT")])
    return finite_or_null(agg)
