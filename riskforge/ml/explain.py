"""Reasons for a boosted-tree score: what each feature adds to its log-odds.

On its way down a tree a row passes from node to node, and the mean prediction
changes at each step. The change belongs to the feature that the node splits on.
Summed over all trees, these changes and the mean at the roots give the row's
log-odds exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from riskforge.session import scratch_path

# The probability of class 1 is 1 / (1 + exp(-2 m)) for a weighted sum m of tree predictions.
LOG_ODDS_PER_PREDICTION = 2.0


def read_trees(spark: SparkSession, model: GBTClassificationModel) -> list[dict[str, np.ndarray]]:
    """The nodes of every tree as arrays indexed by node, from the model's saved
    form (at most ``2 ** (depth + 1)`` nodes a tree)."""
    path = scratch_path(spark, "trees")
    model.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").select(
        "treeID", "id", "prediction", "leftChild", "rightChild",
        F.col("split.featureIndex").alias("feature"), F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"))
    trees = []
    for tree, rows in nodes.toPandas().sort_values(["treeID", "id"]).groupby("treeID"):
        leaf = rows["leftChild"].to_numpy() < 0
        own = rows["id"].to_numpy()
        trees.append({
            "value": rows["prediction"].to_numpy() * model.treeWeights[tree] * LOG_ODDS_PER_PREDICTION,
            "left": np.where(leaf, own, rows["leftChild"]), "right": np.where(leaf, own, rows["rightChild"]),
            "feature": np.where(leaf, 0, rows["feature"]), "threshold": np.where(leaf, 0.0, rows["threshold"])})
    return trees


def contributions_of(trees: Sequence[dict[str, np.ndarray]], x: np.ndarray, depth: int) -> np.ndarray:
    """What each column of ``x`` adds to the log-odds of each row. A row that has
    reached its leaf stays there and adds nothing more."""
    out, rows = np.zeros(x.shape), np.arange(len(x))
    for t in trees:
        node = np.zeros(len(x), dtype=int)
        for _ in range(depth):
            feature = t["feature"][node]
            child = np.where(x[rows, feature] <= t["threshold"][node], t["left"][node], t["right"][node])
            out[rows, feature] += t["value"][child] - t["value"][node]
            node = child
    return out


def contributions(spark: SparkSession, model: GBTClassificationModel, features: str | Column) -> Column:
    """Array of contributions to the log-odds, one per entry of a vector column."""
    trees, depth = read_trees(spark, model), model.getMaxDepth()

    def explain(x: pd.Series) -> pd.Series:
        return pd.Series(list(contributions_of(trees, np.stack(x.to_list()), depth))) if len(x) else x

    return F.pandas_udf(explain, ArrayType(DoubleType()))(vector_to_array(features))


def ranked_reasons(explained: DataFrame, key: str, values: dict[str, Column], score: str) -> DataFrame:
    """A row per feature, from the one that raised the risk most to the one that
    lowered it most. ``values`` maps feature names, in vector order, to what is shown."""
    reasons = F.array(*[
        F.struct((-F.col("contributions")[i]).alias("order"), F.lit(name).alias("feature"), value.cast("double").alias("value"))
        for i, (name, value) in enumerate(values.items())])
    return explained.select(key, score, F.posexplode(F.array_sort(reasons)).alias("position", "r")).select(
        key, "r.feature", "r.value", (-F.col("r.order")).alias("contribution"),
        (F.col("position") + 1).alias("rank"), F.col(score).alias("score"))
