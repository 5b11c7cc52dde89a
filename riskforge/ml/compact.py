"""The compact scoring model: ten raw applicant inputs, four derived
features, one boosted-tree model, saved as a single pipeline.

The feature derivation is a ``SQLTransformer`` stage inside the saved
pipeline, so training rows and scoring requests go through exactly the same
cleaning (sentinels to missing), ratios (missing on a zero divisor or a
non-finite result) and -1 fill.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.ml import evaluation, learners
from riskforge.ml.stages import ClassOneProbability, FillMissing
from riskforge.operators import splits
from riskforge.plans.applicant import COMPACT_FEATURES, COMPACT_INPUTS
from riskforge.session import cut_lineage


def _finite(expr: str) -> str:
    return f"CASE WHEN isnan({expr}) OR abs({expr}) = double('inf') THEN NULL ELSE {expr} END"


def _ratio(a: str, b: str) -> str:
    return _finite(f"try_divide(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE))")


# Cleaning and the four derived features, as one statement over the raw inputs.
DERIVE_SQL = (
    "SELECT *, "
    + _ratio("AMT_ANNUITY", "AMT_CREDIT") + " AS NEW_ANNUITY_OVER_CREDIT, "
    + _ratio("EXT_SOURCE_2", "EXT_SOURCE_3") + " AS NEW_EXT_1, "
    + _ratio("EXT_SOURCE_1", "(CAST(DAYS_BIRTH AS DOUBLE) / 365.0)") + " AS NEW_EXT1_TO_BIRTH_RATIO, "
    + _ratio("DAYS_EMPLOYED_CLEAN", "(CAST(DAYS_BIRTH AS DOUBLE) / 365.0)") + " AS NEW_AGE_OVER_WORK "
    "FROM (SELECT *, nullif(DAYS_EMPLOYED, 365243) AS DAYS_EMPLOYED_CLEAN, "
    "nullif(DAYS_LAST_PHONE_CHANGE, 0) AS DAYS_LAST_PHONE_CHANGE_CLEAN FROM __THIS__)"
)
# Model inputs after derivation (cleaned copies stand in for the raw columns).
MODEL_COLUMNS = [
    "NEW_ANNUITY_OVER_CREDIT", "DAYS_EMPLOYED_CLEAN", "NEW_EXT_1", "EXT_SOURCE_2", "NEW_EXT1_TO_BIRTH_RATIO",
    "DAYS_LAST_PHONE_CHANGE_CLEAN", "AMT_GOODS_PRICE", "AMT_CREDIT", "DAYS_ID_PUBLISH", "NEW_AGE_OVER_WORK",
]
GBT_PARAMS = {"rounds": 100, "learning_rate": 0.1, "max_depth": 5}


def compact_pipeline(seed: int = 1, label: str = "label", **params) -> Pipeline:
    """Derive, fill -1, assemble, boosted trees, and ``PROB_1``."""
    p = {**GBT_PARAMS, **params}
    return Pipeline(stages=[
        SQLTransformer(statement=DERIVE_SQL),
        FillMissing(inputCols=MODEL_COLUMNS, value=-1.0, suffix="__filled"),
        VectorAssembler(inputCols=[f"{c}__filled" for c in MODEL_COLUMNS], outputCol="features",
                        handleInvalid="keep"),
        learners.gbt(seed=seed, label=label, **p),
        ClassOneProbability(inputCol="probability", outputCol="PROB_1"),
    ])


def training_rows(app: DataFrame) -> DataFrame:
    """Key, label and the ten raw inputs of applicants whose gender is not
    'XNA'."""
    return app.where(~F.col("CODE_GENDER").eqNullSafe("XNA")).select("SK_ID_CURR", "TARGET", *COMPACT_INPUTS)


def train(app: DataFrame, k: int = 3, seed: int = 1) -> tuple[PipelineModel, float | None, DataFrame]:
    """Fit on labelled rows, report ``k``-fold cross-validated AUC, and score
    the unlabelled rows: returns ``(model, cv_auc, predictions)``."""
    rows = training_rows(app)
    labelled = cut_lineage(rows.where(F.col("TARGET").isNotNull()).withColumn("label", F.col("TARGET").cast("double")))
    pipe = compact_pipeline(seed)
    folded = cut_lineage(splits.stratified_folds(labelled, "SK_ID_CURR", "label", k, seed))

    def fold_auc(f):
        m = pipe.fit(folded.where(F.col("fold") != f))
        return evaluation.auc(m.transform(folded.where(F.col("fold") == f)), "label", "PROB_1")

    results = evaluation.in_parallel([lambda: pipe.fit(labelled)] + [lambda f=f: fold_auc(f) for f in range(k)])
    model, aucs = results[0], [a for a in results[1:] if a is not None]
    preds = model.transform(rows.where(F.col("TARGET").isNull())).select("SK_ID_CURR", F.col("PROB_1").alias("TARGET"))
    return model, (sum(aucs) / len(aucs) if aucs else None), preds


def score_requests(model: PipelineModel, requests: DataFrame, key: str = "request_id") -> DataFrame:
    """Derived features and both class probabilities per request."""
    scored = model.transform(requests)
    return scored.select(key, "NEW_ANNUITY_OVER_CREDIT", "NEW_EXT_1", "NEW_EXT1_TO_BIRTH_RATIO",
                         "NEW_AGE_OVER_WORK", (F.lit(1.0) - F.col("PROB_1")).alias("PROB_0"), "PROB_1")


__all__ = ["compact_pipeline", "train", "score_requests", "DERIVE_SQL", "MODEL_COLUMNS", "COMPACT_FEATURES"]
