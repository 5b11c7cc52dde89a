"""Distributed learners for the default model.

Logistic regression, a single tree and three forest variants are MLlib
estimators configured from named presets. Boosted trees follow MLlib's method
over rows that are coded once (``level_trees``); :func:`gbt` gives MLlib's own,
which can be saved in a pipeline. Adaptive boosting of
stumps is a driver loop of weighted ``DecisionTreeClassifier`` fits whose
row weights are updated with column expressions, with the lineage cut
(checkpointed) every few rounds.

Learner parity: MLlib grows trees level-wise with binned splits, samples
features per node rather than per tree, and its gradient boosting has no
leaf count or L1/L2 terms, so scores differ from other boosting libraries;
the ranking quality (AUC) is what is compared.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.ml.level_trees import BoostedTrees
from riskforge.session import cut_lineage

LEARNERS = ("logistic", "decision_tree", "random_forest", "bagging", "extra_trees", "adaboost", "boosted_trees")


def gbt(rounds: int = 100, learning_rate: float = 0.1, max_depth: int = 5, feature_share: float | None = None,
        seed: int = 1, features: str = "features", label: str = "label", prefix: str = "",
        subsample: float = 1.0, max_bins: int = 32, min_rows_per_leaf: int = 1, **extra) -> GBTClassifier:
    """Gradient-boosted trees; ``feature_share`` is the share of features
    tried at each split."""
    strategy = "all" if feature_share in (None, 1.0) else str(float(feature_share))
    est = GBTClassifier(featuresCol=features, labelCol=label, maxIter=int(rounds), stepSize=float(learning_rate),
                        maxDepth=int(max_depth), featureSubsetStrategy=strategy, seed=int(seed),
                        subsamplingRate=float(subsample), maxBins=int(max_bins),
                        minInstancesPerNode=int(min_rows_per_leaf), **extra)
    if prefix:
        # The boosted-trees constructor takes no output-column names; the
        # estimator's setters do.
        out = _outputs(prefix)
        est = (est.setPredictionCol(out["predictionCol"]).setProbabilityCol(out["probabilityCol"])
               .setRawPredictionCol(out["rawPredictionCol"]))
    return est


def _outputs(prefix: str) -> dict:
    if not prefix:
        return {}
    return {"predictionCol": f"{prefix}prediction", "probabilityCol": f"{prefix}probability",
            "rawPredictionCol": f"{prefix}rawPrediction"}


def make(name: str, seed: int = 1, features: str = "features", label: str = "label", prefix: str = "",
         n_rows: int | None = None, **params):
    """An estimator by name (see ``LEARNERS``); ``params`` override the preset."""
    out = _outputs(prefix)
    if name == "boosted_trees":
        return BoostedTrees(features=features, label=label, prefix=prefix, **params)
    if name == "logistic":
        reg = params.pop("regParam", 1.0 / n_rows if n_rows else 0.0)
        return LogisticRegression(featuresCol=features, labelCol=label, elasticNetParam=0.0, regParam=reg,
                                  standardization=params.pop("standardization", True), maxIter=params.pop("maxIter", 100),
                                  **out, **params)
    if name == "decision_tree":
        return DecisionTreeClassifier(featuresCol=features, labelCol=label, maxDepth=params.pop("maxDepth", 30),
                                      seed=seed, **out, **params)
    if name == "random_forest":
        return RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=params.pop("numTrees", 100),
                                      seed=seed, **out, **params)
    if name == "bagging":
        return RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=params.pop("numTrees", 10),
                                      featureSubsetStrategy="all", bootstrap=True, seed=seed, **out, **params)
    if name == "extra_trees":
        return RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=params.pop("numTrees", 100),
                                      featureSubsetStrategy="sqrt", bootstrap=False, seed=seed, **out, **params)
    if name == "adaboost":
        return AdaBoostStumps(rounds=params.pop("rounds", 50), seed=seed, features=features, label=label,
                              prefix=prefix, **params)
    raise ValueError(f"unknown learner {name!r}; expected one of {LEARNERS}")


def class_one_probability(df: DataFrame, probability: str = "probability", out: str = "p1") -> DataFrame:
    return df.withColumn(out, vector_to_array(F.col(probability))[1])


# --- adaptive boosting of stumps -----------------------------------------------------------------


@dataclass
class AdaBoostModel:
    stumps: list
    alphas: list[float]
    features: str
    prefix: str

    @property
    def probability_col(self) -> str:
        return f"{self.prefix}p1"

    def transform(self, df: DataFrame) -> DataFrame:
        """Adds ``{prefix}p1``: a logistic squash of the normalised weighted
        vote ``sum(alpha_m * (2*pred_m - 1)) / sum(alpha_m)``."""
        score = F.lit(0.0)
        out = df
        for i, (stump, a) in enumerate(zip(self.stumps, self.alphas)):
            col = f"__ada_{i}"
            out = stump.setPredictionCol(col).setProbabilityCol(f"{col}_p").setRawPredictionCol(f"{col}_r") \
                .transform(out).drop(f"{col}_p", f"{col}_r")
            score = score + F.lit(a) * (F.lit(2.0) * F.col(col) - F.lit(1.0))
        total = sum(self.alphas) or 1.0
        p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * score / F.lit(total)))
        return out.withColumn(self.probability_col, p1).drop(*[f"__ada_{i}" for i in range(len(self.stumps))])


class AdaBoostStumps:
    """Discrete AdaBoost (SAMME, two classes) over depth-one trees."""

    def __init__(self, rounds: int = 50, learning_rate: float = 1.0, seed: int = 1, features: str = "features",
                 label: str = "label", prefix: str = "", checkpoint_every: int = 5):
        self.rounds, self.learning_rate, self.seed = rounds, learning_rate, seed
        self.features, self.label, self.prefix = features, label, prefix
        self.checkpoint_every = checkpoint_every

    def fit(self, df: DataFrame) -> AdaBoostModel:
        cur = df.select(self.features, F.col(self.label).cast("double").alias("__y"),
                        F.lit(1.0).alias("__w"))
        cur = cut_lineage(cur)
        stumps, alphas = [], []
        for m in range(self.rounds):
            tree = DecisionTreeClassifier(featuresCol=self.features, labelCol="__y", weightCol="__w", maxDepth=1,
                                          seed=self.seed + m, predictionCol="__pred", probabilityCol="__prob",
                                          rawPredictionCol="__raw")
            model = tree.fit(cur)
            pred = model.transform(cur)
            miss = (F.col("__pred") != F.col("__y")).cast("double")
            stats = pred.agg(F.sum(F.col("__w") * miss).alias("e"), F.sum("__w").alias("t")).collect()[0]
            err = (stats["e"] or 0.0) / (stats["t"] or 1.0)
            if err >= 0.5:
                break
            err = max(err, 1e-10)
            alpha = self.learning_rate * math.log((1.0 - err) / err)
            stumps.append(model)
            alphas.append(alpha)
            if err <= 1e-10:
                break
            # renormalise so the weights keep summing to 1 (no overflow over many rounds)
            e, t = float(stats["e"] or 0.0), float(stats["t"] or 1.0)
            new_total = (t - e) + e * math.exp(alpha)
            cur = pred.select(self.features, "__y",
                              (F.col("__w") * F.exp(F.lit(alpha) * miss) / F.lit(new_total)).alias("__w"))
            if (m + 1) % self.checkpoint_every == 0:
                cur = cut_lineage(cur)
        return AdaBoostModel(stumps, alphas, self.features, self.prefix)
