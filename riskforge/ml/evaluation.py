"""Training and evaluating learners on a model matrix: holdout AUC,
class-balanced cross-validation, metric means and a learner leaderboard.

The labelled matrix is assembled once and checkpointed to the shared
checkpoint folder; every fit and score then reads that copy. AUCs come
from the exact, distributed :func:`riskforge.operators.metrics.roc_auc`.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.ml import learners
from riskforge.ml.level_trees import BoostedTreesModel
from riskforge.ml.matrix import ModelMatrix
from riskforge.operators import metrics, splits
from riskforge.session import cut_lineage, in_parallel

VEC, Y, P1 = "features", "label", "p1"


@dataclass
class Prepared:
    """Labelled rows as ``(key, label, features, fold?, holdout?)``."""
    data: DataFrame
    key: str
    features: list[str]


def prepare(mm: ModelMatrix, k: int | None = None, seed: int = 1, holdout_share: float = 0.2) -> Prepared:
    """Assemble the labelled rows, add the seeded holdout flag and (with
    ``k``) class-balanced folds, and checkpoint the result."""
    vec = mm.assembler(VEC).transform(mm.labelled()).select(
        mm.key, F.col(mm.label).cast("double").alias(Y), VEC)
    vec = vec.withColumn("holdout", splits.holdout_flag(mm.key, seed, holdout_share))
    if k:
        vec = splits.stratified_folds(vec, mm.key, Y, k, seed)
    return Prepared(cut_lineage(vec), mm.key, mm.features)


def fit(name: str, train: DataFrame, seed: int = 1, **params):
    n = train.count() if name == "logistic" else None
    return learners.make(name, seed=seed, features=VEC, label=Y, n_rows=n, **params).fit(train)


def score(model, df: DataFrame) -> DataFrame:
    """Add ``p1`` (P(class 1)) with any fitted learner of this module."""
    if isinstance(model, (learners.AdaBoostModel, BoostedTreesModel)):
        return model.transform(df).withColumnRenamed(model.probability_col, P1)
    out = model.transform(df)
    prob = model.getOrDefault("probabilityCol") if model.hasParam("probabilityCol") else "probability"
    return learners.class_one_probability(out, prob, P1)


def auc(df: DataFrame, label: str = Y, score_col: str = P1) -> float | None:
    row = metrics.roc_auc(df, label, [score_col]).collect()
    return row[0]["auc"] if row else None


def holdout_report(prep: Prepared, name: str, model_name: str | None = None, seed: int = 1, **params) -> DataFrame:
    """Fit on the training part, score the seeded 20% holdout: one row with
    ``model_name, n_train, n_holdout, holdout_auc``."""
    train, hold = prep.data.where(~F.col("holdout")), prep.data.where(F.col("holdout"))
    model = fit(name, train, seed, **params)
    a = auc(score(model, hold))
    spark = prep.data.sparkSession
    counts = prep.data.agg(F.count_if(~F.col("holdout")).alias("t"), F.count_if(F.col("holdout")).alias("h")).collect()[0]
    return spark.createDataFrame([(model_name or name, int(counts["t"]), int(counts["h"]), a)],
                                 "model_name string, n_train bigint, n_holdout bigint, holdout_auc double")


def cross_validate(prep: Prepared, name: str = "boosted_trees", k: int = 3, seed: int = 1,
                   with_train: bool = True, **params) -> DataFrame:
    """Per fold: rows held out, AUC on them of a model fitted on the other
    folds, and (optionally) that model's AUC on its own training rows."""
    if "fold" not in prep.data.columns:
        raise ValueError("prepare the matrix with k folds first")
    def one(f):
        train, test = prep.data.where(F.col("fold") != f), prep.data.where(F.col("fold") == f)
        model = fit(name, train, seed, **params)
        test_auc = auc(score(model, test))
        train_auc = auc(score(model, train)) if with_train else None
        return (f, test.count(), test_auc, train_auc)

    rows = in_parallel([lambda f=f: one(f) for f in range(k)])
    return prep.data.sparkSession.createDataFrame(
        rows, "fold int, n_rows bigint, test_auc double, train_auc double")


def out_of_fold(prep: Prepared, name: str, k: int, seed: int = 1, **params) -> DataFrame:
    """``(key, label, fold, p1)`` where each row is scored by the model fitted
    without its fold."""
    def one(f):
        train, test = prep.data.where(F.col("fold") != f), prep.data.where(F.col("fold") == f)
        model = fit(name, train, seed, **params)
        return score(model, test).select(prep.key, Y, "fold", P1)

    parts = in_parallel([lambda f=f: one(f) for f in range(k)])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cross_validate_metrics(prep: Prepared, name: str = "boosted_trees", k: int = 5, seed: int = 1,
                           **params) -> DataFrame:
    """Fold means of accuracy, F1, AUC, recall and precision (class 1 is
    predicted when P(1) > 0.5; undefined ratios are 0)."""
    oof = cut_lineage(out_of_fold(prep, name, k, seed, **params))
    pred = (F.col(P1) > 0.5).cast("int")
    y = F.col(Y).cast("int")
    per_fold = oof.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pred == y).alias("correct"),
        F.count_if((pred == 1) & (y == 1)).alias("tp"),
        F.count_if(pred == 1).alias("pp"),
        F.count_if(y == 1).alias("ap"))
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("pp").cast("double")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("ap").cast("double")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(F.lit(2.0) * prec * rec, prec + rec), F.lit(0.0))
    fold_stats = per_fold.select("fold", (F.col("correct") / F.col("n")).alias("accuracy"),
                                 f1.alias("f1"), rec.alias("recall"), prec.alias("precision"))
    fold_auc = [auc(oof.where(F.col("fold") == f)) for f in range(k)]
    means = fold_stats.agg(*[F.avg(c).alias(c) for c in ("accuracy", "f1", "recall", "precision")]).collect()[0]
    auc_mean = sum(a for a in fold_auc if a is not None) / max(1, len([a for a in fold_auc if a is not None]))
    rows = [("accuracy", means["accuracy"]), ("f1", means["f1"]), ("roc_auc", auc_mean),
            ("recall", means["recall"]), ("precision", means["precision"])]
    return prep.data.sparkSession.createDataFrame(rows, "metric string, mean_value double")


def leaderboard(prep: Prepared, names=learners.LEARNERS, k: int = 2, seed: int = 1,
                params: dict | None = None) -> tuple[DataFrame, list[str]]:
    """Mean held-out AUC over ``k`` class-balanced folds and fitting minutes
    per learner, ranked best first (ties by name). Learners that fail are
    left out and returned in the second element."""
    params = params or {}
    rows, failed = [], []
    for name in names:
        t0 = time.perf_counter()
        try:
            cv = cross_validate(prep, name, k, seed, with_train=False, **params.get(name, {})).collect()
        except Exception as exc:
            failed.append(f"{name}: {exc.__class__.__name__}: {str(exc)[:200]}")
            continue
        minutes = (time.perf_counter() - t0) / 60.0
        aucs = [r["test_auc"] for r in cv if r["test_auc"] is not None]
        rows.append((name, sum(aucs) / len(aucs) if aucs else None, minutes))
    rows.sort(key=lambda r: (-(r[1] if r[1] is not None else -1.0), r[0]))
    ranked = [(n, a, m, i + 1) for i, (n, a, m) in enumerate(rows)]
    df = prep.data.sparkSession.createDataFrame(ranked, "model_name string, roc_auc_cv double, minutes double, rank int")
    return df, failed
