"""Applicant table: cleaning, derived ratios and scores, encoding, scaling.

``clean_applicants`` and ``derived_features`` are stateless projections;
encoding and scaling are fitted (rare levels, vocabularies, min-max ranges)
over the rows passed in, labelled and unlabelled together by default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskforge.functions.columns import (finite_ratio, flag_fraction, power, qcol,
                                         ratio, sentinel_to_null, weighted_sum, yes_no_flag)
from riskforge.operators import encoding
from riskforge.operators.rollup import finite_or_null
from riskforge.operators.table import not_equal, select_by_pattern

KEY, LABEL = "SK_ID_CURR", "TARGET"
DAYS_SENTINEL = 365243
YES_NO_COLUMNS = ["FLAG_OWN_CAR", "EMERGENCYSTATE_MODE", "FLAG_OWN_REALTY"]
# Descriptive columns whose levels under 5% of rows are merged into 'Rare'.
RARE_COLUMNS = [
    "NAME_INCOME_TYPE", "NAME_TYPE_SUITE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS",
    "NAME_HOUSING_TYPE", "OCCUPATION_TYPE", "WALLSMATERIAL_MODE", "HOUSETYPE_MODE", "ORGANIZATION_TYPE",
]
# Weights of the credit-bureau enquiry counts in NEW_MT_REQ_CREDIT_BUREAU.
ENQUIRY_WEIGHTS = [
    ("AMT_REQ_CREDIT_BUREAU_HOUR", 0.3), ("AMT_REQ_CREDIT_BUREAU_DAY", 0.25),
    ("AMT_REQ_CREDIT_BUREAU_WEEK", 0.175), ("AMT_REQ_CREDIT_BUREAU_MON", 0.125),
    ("AMT_REQ_CREDIT_BUREAU_QRT", 0.1), ("AMT_REQ_CREDIT_BUREAU_YEAR", 0.05),
]
# Weights of the housing measures in NEW_HOME_OVERALL_SCORE (the emergency-state
# flag is added with weight 1).
HOME_WEIGHTS = [
    ("APARTMENTS_AVG", 5), ("BASEMENTAREA_AVG", 2), ("COMMONAREA_AVG", 4), ("ELEVATORS_AVG", 1),
    ("ENTRANCES_AVG", 1), ("FLOORSMAX_AVG", 2), ("FLOORSMIN_AVG", 2), ("LANDAREA_AVG", 3),
    ("LIVINGAPARTMENTS_AVG", 2), ("LIVINGAREA_AVG", 3), ("NONLIVINGAPARTMENTS_AVG", 1),
    ("NONLIVINGAREA_AVG", 1), ("YEARS_BUILD_AVG", -1),
]
# The ten inputs of the compact scoring model and the features kept from them.
COMPACT_INPUTS = ["AMT_ANNUITY", "AMT_CREDIT", "DAYS_EMPLOYED", "EXT_SOURCE_2", "EXT_SOURCE_3", "DAYS_BIRTH",
                  "DAYS_LAST_PHONE_CHANGE", "AMT_GOODS_PRICE", "DAYS_ID_PUBLISH", "EXT_SOURCE_1"]
COMPACT_FEATURES = ["NEW_ANNUITY_OVER_CREDIT", "DAYS_EMPLOYED", "NEW_EXT_1", "EXT_SOURCE_2",
                    "NEW_EXT1_TO_BIRTH_RATIO", "DAYS_LAST_PHONE_CHANGE", "AMT_GOODS_PRICE", "AMT_CREDIT",
                    "DAYS_ID_PUBLISH", "NEW_AGE_OVER_WORK"]


def clean_applicants(app: DataFrame) -> DataFrame:
    """Drop 'XNA' genders (a missing gender is kept), null the day
    sentinels, and fill a missing family size with 0."""
    out = app.where(not_equal("CODE_GENDER", "XNA"))
    repl = {
        "DAYS_EMPLOYED": sentinel_to_null("DAYS_EMPLOYED", DAYS_SENTINEL),
        "DAYS_LAST_PHONE_CHANGE": sentinel_to_null("DAYS_LAST_PHONE_CHANGE", 0),
    }
    if "CNT_FAM_MEMBERS" in app.columns:
        repl["CNT_FAM_MEMBERS"] = F.coalesce(F.col("CNT_FAM_MEMBERS"), F.lit(0))
    return out.withColumns(repl)


def age_years() -> Column:
    """``DAYS_BIRTH / 365`` (negative, like the day counts)."""
    return F.col("DAYS_BIRTH").cast("double") / F.lit(365.0)


def compact_feature_columns(inputs: DataFrame | None = None) -> list[Column]:
    """The four derived compact features; a zero divisor or any non-finite
    result gives missing."""
    age = age_years()
    return [
        finite_ratio("AMT_ANNUITY", "AMT_CREDIT").alias("NEW_ANNUITY_OVER_CREDIT"),
        finite_ratio("EXT_SOURCE_2", "EXT_SOURCE_3").alias("NEW_EXT_1"),
        finite_ratio(F.col("EXT_SOURCE_1"), age).alias("NEW_EXT1_TO_BIRTH_RATIO"),
        finite_ratio(F.col("DAYS_EMPLOYED"), age).alias("NEW_AGE_OVER_WORK"),
    ]


def compact_features(app: DataFrame) -> DataFrame:
    """Ten unscaled features of the compact model, plus key and label."""
    cleaned = clean_applicants(app.select(KEY, LABEL, "CODE_GENDER", *COMPACT_INPUTS))
    feats = cleaned.select(KEY, LABEL, *COMPACT_INPUTS, *compact_feature_columns())
    return feats.select(KEY, LABEL, *COMPACT_FEATURES)


def derived_features(app: DataFrame) -> DataFrame:
    """Add the 18 derived applicant features (IEEE division, so a zero
    divisor gives an infinity that is nulled once the feature table is
    assembled)."""
    age = age_years()
    x1, x2, x3 = F.col("EXT_SOURCE_1"), F.col("EXT_SOURCE_2"), F.col("EXT_SOURCE_3")
    docs = select_by_pattern(app, "FLAG_DOCUMEN")
    flags = select_by_pattern(app, "FLAG_", "FLAG_DOC")
    new = {
        "NEW_AGE_OVER_CHLD": ratio(F.col("CNT_CHILDREN"), age),
        "NEW_LIVEAREA_OVER_FAM_MEMBERS": ratio(F.col("LIVINGAREA_AVG"), F.col("CNT_FAM_MEMBERS") + F.lit(1)),
        "NEW_DOCUMENT_FULLFILLMENT": flag_fraction(docs),
        "NEW_FLAG_ITEMS": flag_fraction(flags),
        "NEW_AGE_OVER_WORK": ratio(F.col("DAYS_EMPLOYED"), age),
        "NEW_INCOME_OVER_CREDIT": ratio("AMT_INCOME_TOTAL", "AMT_CREDIT"),
        "NEW_ANNUITY_OVER_CREDIT": ratio("AMT_ANNUITY", "AMT_CREDIT"),
        "NEW_PROPERTY_TOTAL": F.col("AMT_GOODS_PRICE") + F.col("AMT_CREDIT"),
        "NEW_MT_REQ_CREDIT_BUREAU": weighted_sum(ENQUIRY_WEIGHTS),
        "NEW_HOME_OVERALL_SCORE": weighted_sum(HOME_WEIGHTS) + F.col("EMERGENCYSTATE_MODE"),
        "NEW_EXT_1": ratio(x2, x3),
        "NEW_EXT_2": power(x2, x3),
        "NEW_EXT_3": ratio(x2, x3) * x1,
        "NEW_EXT_4": F.lit(2.0) * x2 + F.lit(3.0) * x3 + x1,
        "NEW_EXT_5": (F.lit(4.0) * x1 + F.lit(2.0) * F.col("DAYS_BIRTH") + F.col("AMT_ANNUITY")
                      + F.lit(3.0) * x2 + F.lit(4.0) * F.col("AMT_GOODS_PRICE")
                      + F.lit(1.5) * F.col("DAYS_EMPLOYED")),
        "NEW_EXT_6": x1 * x2 * x3,
        "NEW_EXT1_TO_BIRTH_RATIO": ratio(x1, age),
        "NEW_EXT3_TO_BIRTH_RATIO": ratio(x3, age),
    }
    return app.withColumns(new)


def applicant_base(app: DataFrame) -> DataFrame:
    """Cleaning, yes/no flags and derived features (steps before fitting)."""
    cleaned = clean_applicants(app)
    flagged = cleaned.withColumns({c: yes_no_flag(c) for c in YES_NO_COLUMNS if c in cleaned.columns})
    return derived_features(flagged)


def fit_levels(app: DataFrame) -> dict[str, dict[str, list[str]]]:
    """Levels that decide how text columns are coded: ``frequent`` ones (5% of
    rows) of columns with rare levels, those of columns with ``two`` values
    (missing counts as one), and those of all ``other`` text columns."""
    base = applicant_base(app)
    frequent = encoding.fit_frequent_levels(base, [c for c in RARE_COLUMNS if c in base.columns], 0.05)
    base = encoding.collapse_rare(base, frequent)
    text = encoding.string_columns_of(base)
    two = encoding.two_valued_levels(base, text)
    return {"frequent": {c: sorted(kept) for c, kept in frequent.items()}, "two": two,
            "other": encoding.fit_vocabularies(base, [c for c in text if c not in two])}


def code_applicants(app: DataFrame, levels: dict[str, dict[str, list[str]]]) -> DataFrame:
    """Cleaned applicants with derived features and text coded by fitted ``levels``, not scaled."""
    base = encoding.collapse_rare(applicant_base(app), levels["frequent"])
    coded, _ = encoding.one_hot(encoding.label_encode(base, levels["two"]), levels["other"], drop_first=False, nan_column=False)
    return finite_or_null(coded)


def applicant_features(app: DataFrame) -> DataFrame:
    """Cleaned applicants with derived features, rare levels collapsed (5%),
    text with two values label-coded, other text one-hot coded, and numbers
    min-max scaled (key and label excluded)."""
    coded = code_applicants(app, fit_levels(app))
    return encoding.minmax_scale(coded, encoding.fit_minmax(coded, [c for c in coded.columns if c not in (KEY, LABEL)]))


def baseline_features(app: DataFrame) -> DataFrame:
    """Control feature set: drop 'XNA' genders, null the employment
    sentinel, fill text gaps with the mode and numbers with the median (label
    untouched), then one-hot code text with a missing indicator."""
    from riskforge.operators import cleaning

    out = app.where(not_equal("CODE_GENDER", "XNA")).withColumn(
        "DAYS_EMPLOYED", sentinel_to_null("DAYS_EMPLOYED", DAYS_SENTINEL))
    text = encoding.string_columns_of(out)
    numeric = [c for c in out.columns if c not in text and c not in (KEY, LABEL)]
    out = cleaning.impute(out, cleaning.fit_modes(out, text))
    medians = cleaning.fit_medians(out, numeric)
    out = cleaning.impute(out.select(*[F.col(c).cast("double").alias(c) if c in numeric else qcol(c)
                                       for c in out.columns]), medians)
    vocab = encoding.fit_vocabularies(out, text)
    coded, _ = encoding.one_hot(out, vocab, drop_first=False, nan_column=True)
    return coded
