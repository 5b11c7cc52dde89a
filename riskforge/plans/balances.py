"""Monthly balance histories of cards and point-of-sale/cash loans, rolled up
per applicant.

Text columns are one-hot coded (with a missing indicator), a few ratios are
derived per month, and every column gets min, max, mean, sum and sample
variance in one aggregation per applicant, plus the true row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.functions.columns import condition_flag, qcol, ratio
from riskforge.operators import encoding
from riskforge.operators.rollup import aggregate_all, finite_or_null

KEY = "SK_ID_CURR"
STATS = ("min", "max", "mean", "sum", "var")


def _encoded(df: DataFrame, vocab: dict | None) -> tuple[DataFrame, dict]:
    text = encoding.string_columns_of(df)
    vocab = vocab if vocab is not None else encoding.fit_vocabularies(df, text)
    coded, _ = encoding.one_hot(df, {c: vocab[c] for c in text}, drop_first=False, nan_column=True)
    return coded, vocab


def card_features(cards: DataFrame, vocab: dict | None = None, null_nonfinite: bool = True) -> DataFrame:
    """Per applicant: usage ratios (balance over limit, and ATM, other and POS
    drawings over all drawings, the 'other' share per mille) and five
    statistics of every card column (``CC_BAL_*``), plus ``CC_COUNT``."""
    coded, _ = _encoded(cards.drop("SK_ID_PREV"), vocab)
    coded = coded.withColumns({
        "used_limit": ratio("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL", 100.0),
        "atm_ratio": ratio("AMT_DRAWINGS_ATM_CURRENT", "AMT_DRAWINGS_CURRENT", 100.0),
        "other_ratio": ratio("AMT_DRAWINGS_OTHER_CURRENT", "AMT_DRAWINGS_CURRENT", 1000.0),
        "pos_ratio": ratio("AMT_DRAWINGS_POS_CURRENT", "AMT_DRAWINGS_CURRENT", 100.0),
    })
    out = aggregate_all(coded, KEY, "CC_BAL_", STATS, extra=[F.count(F.lit(1)).alias("CC_COUNT")])
    return finite_or_null(out) if null_nonfinite else out


def pos_features(pos: DataFrame, vocab: dict | None = None, null_nonfinite: bool = True) -> DataFrame:
    """Per applicant: five statistics of every point-of-sale column
    (``POS_*``) including instalments paid so far, a flag for loans whose
    remaining instalments reached 0 without a 'Completed' month, and
    ``POS_COUNT``."""
    coded, vocab = _encoded(pos.drop("SK_ID_PREV"), vocab)
    coded = coded.withColumn("cnt_ins_curr", F.col("CNT_INSTALMENT") - F.col("CNT_INSTALMENT_FUTURE"))
    agg = aggregate_all(coded, KEY, "POS_", STATS, extra=[F.count(F.lit(1)).alias("POS_COUNT")])
    completed = "POS_NAME_CONTRACT_STATUS_Completed_SUM"
    done = (F.col("POS_CNT_INSTALMENT_FUTURE_MIN") == 0) & (
        qcol(completed) == 0 if completed in agg.columns else F.lit(True))
    out = agg.withColumn("POS_NEW_IS_CREDIT_NOT_COMPLETED_ON_TIME", condition_flag(done))
    return finite_or_null(out) if null_nonfinite else out
