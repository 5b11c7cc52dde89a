"""Earlier applications at the lender, rolled up per applicant.

Each fitted step profiles the table once, whatever the number of columns:

1. day sentinels (365243) in numeric columns become missing, then these columns
   are clamped to fences from their 1%/99% quantiles; numbers with under 10
   values are categories instead;
2. two-valued text columns are label-coded; all categories are one-hot coded
   with drop-first and a missing indicator;
3. indicators with a value under 1% of rows are dropped;
4. five ratios of the amounts are derived;
5. one aggregation per applicant: fixed statistics of the amounts and the
   mean of every indicator (``PREV_*``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskforge.functions.columns import qcol, quoted, ratio, sentinel_to_null
from riskforge.operators import cleaning, encoding, profiling
from riskforge.operators.rollup import aggregate_by_spec, finite_or_null

KEYS = ["SK_ID_CURR", "SK_ID_PREV"]
DAYS_SENTINEL = 365243
# A two-valued column goes if one of its values has less than this share of the rows.
SPARSE = 0.01
# A numeric column with fewer distinct values is treated as a category.
FEW_VALUES = 10

# Statistics of the amount columns and derived ratios.
NUM_AGGREGATIONS = {
    "AMT_ANNUITY": ["min", "max", "mean", "sum"],
    "AMT_APPLICATION": ["min", "max", "mean", "sum"],
    "AMT_CREDIT": ["min", "max", "mean", "sum"],
    "AMT_DOWN_PAYMENT": ["min", "max", "mean", "sum"],
    "AMT_GOODS_PRICE": ["min", "max", "mean", "sum"],
    "HOUR_APPR_PROCESS_START": ["min", "max", "mean"],
    "RATE_DOWN_PAYMENT": ["min", "max", "mean"],
    "DAYS_DECISION": ["min", "max", "mean"],
    "CNT_PAYMENT": ["mean", "sum"],
    "NEW_APP_CREDIT_PERC": ["min", "max", "mean", "var"],
    "NEW_APPLICATION_CREDIT_DIFF": ["min", "max", "mean", "sum"],
    "NEW_CREDIT_TO_ANNUITY_RATIO": ["mean", "max"],
    "NEW_DOWN_PAYMENT_TO_CREDIT": ["mean"],
    "NEW_CREDIT_TO_GOODS_RATIO": ["mean", "max"],
    "SK_ID_PREV": ["nunique"],
    "DAYS_TERMINATION": ["max"],
}


def _few_valued(df: DataFrame, columns: list[str]) -> set[str]:
    """The numeric ``columns`` with so few distinct values that they count as categories."""
    counts = profiling.distinct_counts(df.select(*[qcol(c) for c in columns]))
    return {c for c, n in counts.items() if n < FEW_VALUES}


def uninformative(df: DataFrame, indicators: list[str], threshold: float) -> list[str]:
    """The 0/1 ``indicators`` of which one value has less than ``threshold`` of the rows."""
    n, *ones = df.selectExpr("count(1)", *[f"coalesce(sum({quoted(c)}), 0)" for c in indicators]).first()
    return [c for c, k in zip(indicators, ones) if n == 0 or min(k, n - k) / n < threshold]


def previous_application_features(prev: DataFrame, cap_before_sentinels: bool = False,
                                  null_nonfinite: bool = True) -> DataFrame:
    """One row per applicant with ``PREV_*`` aggregates of earlier applications.

    ``cap_before_sentinels`` restores the older order (clamp first, then null
    sentinels), in which a frequent sentinel distorts the fences."""
    # 1. sentinels and outliers on numeric columns
    numbers = profiling.numeric_columns(prev, KEYS)
    few = _few_valued(prev, numbers)
    measures = [c for c in numbers if c not in few]

    def null_sentinels(df):
        return df.withColumns({c: sentinel_to_null(c, DAYS_SENTINEL) for c in measures})

    if cap_before_sentinels:
        fences = cleaning.fit_outlier_fences(prev, measures, 0.01, 0.99)
        df = null_sentinels(cleaning.cap_outliers(prev, fences, as_double=False))
    else:
        df = null_sentinels(prev)
        fences = cleaning.fit_outlier_fences(df, measures, 0.01, 0.99)
        df = cleaning.cap_outliers(df, fences, as_double=False)

    # 2. label codes for two-valued text (missing counting as a value), then one-hot
    text = profiling.string_columns(prev, KEYS)
    df = encoding.label_encode(df, encoding.two_valued_levels(prev, text))
    few |= _few_valued(df, measures)  # clamping may leave a measure with few values
    categories = [c for c in df.columns if c in few or c in text]
    vocab = encoding.fit_vocabularies(df, categories, min_share=SPARSE)  # step 3 would drop the rarer ones
    df, indicators = encoding.one_hot(df, vocab, drop_first=True, nan_column=True)

    # 3. prune sparse and constant indicators; the measures left have many values
    df = df.drop(*uninformative(df, indicators, SPARSE))

    # 4. derived amount ratios (IEEE division; infinities are nulled at the end)
    derived = {
        "NEW_APP_CREDIT_PERC": ratio("AMT_APPLICATION", "AMT_CREDIT"),
        "NEW_APPLICATION_CREDIT_DIFF": F.col("AMT_APPLICATION") - F.col("AMT_CREDIT"),
        "NEW_CREDIT_TO_ANNUITY_RATIO": ratio("AMT_CREDIT", "AMT_ANNUITY"),
        "NEW_DOWN_PAYMENT_TO_CREDIT": ratio("AMT_DOWN_PAYMENT", "AMT_CREDIT"),
        "NEW_CREDIT_TO_GOODS_RATIO": ratio("AMT_CREDIT", "AMT_GOODS_PRICE"),
    }
    df = df.withColumns({k: v for k, v in derived.items()
                         if all(c in df.columns for c in _inputs(k))})

    # 5. aggregate: fixed statistics plus the mean of every categorical column
    few = {*indicators, *_few_valued(df, [c for c in derived if c in df.columns])}
    spec = {c: f for c, f in NUM_AGGREGATIONS.items() if c in df.columns}
    spec |= {c: ["mean"] for c in df.columns if c in few}
    out = aggregate_by_spec(df, "SK_ID_CURR", spec, "PREV_")
    return finite_or_null(out) if null_nonfinite else out


_INPUTS = {
    "NEW_APP_CREDIT_PERC": ("AMT_APPLICATION", "AMT_CREDIT"),
    "NEW_APPLICATION_CREDIT_DIFF": ("AMT_APPLICATION", "AMT_CREDIT"),
    "NEW_CREDIT_TO_ANNUITY_RATIO": ("AMT_CREDIT", "AMT_ANNUITY"),
    "NEW_DOWN_PAYMENT_TO_CREDIT": ("AMT_DOWN_PAYMENT", "AMT_CREDIT"),
    "NEW_CREDIT_TO_GOODS_RATIO": ("AMT_CREDIT", "AMT_GOODS_PRICE"),
}


def _inputs(name: str):
    return _INPUTS[name]


def one_hot_previous(prev: DataFrame, columns=None, drop_first: bool = False, nan_column: bool = True) -> DataFrame:
    """One-hot code listed columns (default: every text column) of earlier
    applications."""
    cols = columns or [f.name for f in prev.schema.fields if isinstance(f.dataType, StringType)]
    coded, _ = encoding.one_hot(prev, encoding.fit_vocabularies(prev, cols), drop_first, nan_column)
    return coded


__all__ = ["previous_application_features", "one_hot_previous", "NUM_AGGREGATIONS", "qcol"]
