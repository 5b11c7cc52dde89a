"""Exact classification metrics over score columns: ROC AUC, ROC and
precision-recall curves, and a classification report.

Rows are first reduced to class counts per distinct score (a partial
aggregation), then cumulative counts come from the bucketed running totals
of :mod:`riskforge.operators.ordered`, so no step sorts the whole table in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.functions.columns import qcol
from riskforge.operators.ordered import quantile_bucket, rank_and_running_totals
from riskforge.operators.profiling import unpivot_named


def score_counts(df: DataFrame, label: str, scores: Sequence[str] | dict) -> DataFrame:
    """``(score_column, score, pos, neg)`` per distinct score of each score
    column; rows with a missing label or score are left out.

    ``scores`` is a list of column names or a mapping from a name to a score
    expression."""
    items = list(scores.items()) if isinstance(scores, dict) else [(c, qcol(c)) for c in scores]
    long = unpivot_named(df.where(qcol(label).isNotNull()), [(n, e.cast("double")) for n, e in items],
                         ids=[qcol(label).cast("int").alias("__y")], name_col="score_column",
                         value_col="score").where(F.col("score").isNotNull())
    return long.groupBy("score_column", "score").agg(
        F.count_if(F.col("__y") == 1).alias("pos"), F.count_if(F.col("__y") != 1).alias("neg"))


def cumulative_counts(counts: DataFrame) -> DataFrame:
    """Add ``cum_pos``/``cum_neg`` (rows with a strictly lower score) and the
    column totals ``P``/``N``, per score column."""
    framed, bucket = quantile_bucket(counts, "score", ["score_column"])
    ranked = rank_and_running_totals(framed, bucket, ["score"], ["pos", "neg"], ["score_column"])
    totals = counts.groupBy("score_column").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return ranked.drop("__bounds").join(F.broadcast(totals), "score_column")


def _areas(counts: DataFrame) -> DataFrame:
    """Class sizes and ordered pairs (of a positive above a negative) for each score column of class counts."""
    pairs = F.col("pos") * (F.col("cum_neg") + F.lit(0.5) * F.col("neg"))
    return cumulative_counts(counts).groupBy("score_column").agg(
        F.first("P").cast("bigint").alias("P"), F.first("N").cast("bigint").alias("N"),
        F.sum(pairs.cast("double")).alias("__pairs"))


def roc_auc_by_group(df: DataFrame, group: str, label: str, score: str) -> DataFrame:
    """Exact area under the ROC curve of one score within each group: ``(group, auc)``."""
    counts = df.where(qcol(label).isNotNull() & qcol(score).isNotNull()).groupBy(
        qcol(group).alias("score_column"), qcol(score).alias("score")).agg(
        F.count_if(qcol(label) == 1).alias("pos"), F.count_if(qcol(label) != 1).alias("neg"))
    return _areas(counts).select(F.col("score_column").alias(group), F.try_divide(
        F.col("__pairs"), F.col("P").cast("double") * F.col("N").cast("double")).alias("auc"))


def roc_auc(df: DataFrame, label: str, scores: Sequence[str] | dict) -> DataFrame:
    """Exact area under the ROC curve per score column, ties counting one
    half: ``(score_column, n_pos, n_neg, auc)``; ``auc`` is missing without
    both classes."""
    found = _areas(score_counts(df, label, scores))
    # A score without any value has no counts, but still a row.
    names = df.sparkSession.createDataFrame([(c,) for c in scores], "score_column string")
    return names.join(found, "score_column", "left").withColumns(
        {"n_pos": F.coalesce("P", F.lit(0).cast("bigint")), "n_neg": F.coalesce("N", F.lit(0).cast("bigint"))}).select(
        "score_column", "n_pos", "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("__pairs") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
        .alias("auc"))


def roc_curve(df: DataFrame, label: str, score: str | dict) -> DataFrame:
    """False and true positive rates at every distinct threshold ``t``: shares
    of negatives and positives scoring at least ``t``."""
    scores = score if isinstance(score, dict) else [score]
    cum = cumulative_counts(score_counts(df, label, scores))
    at_or_above_neg = F.col("N") - F.col("cum_neg")
    at_or_above_pos = F.col("P") - F.col("cum_pos")
    return cum.select(F.col("score").alias("threshold"),
                      F.try_divide(at_or_above_neg.cast("double"), F.col("N").cast("double")).alias("fpr"),
                      F.try_divide(at_or_above_pos.cast("double"), F.col("P").cast("double")).alias("tpr"))


def pr_curve(df: DataFrame, label: str, score: str | dict) -> DataFrame:
    """Precision and recall at every distinct threshold, and average
    precision ``sum((recall_t - recall_prev) * precision_t)`` over thresholds
    from the top (equal in every row)."""
    scores = score if isinstance(score, dict) else [score]
    cum = cumulative_counts(score_counts(df, label, scores))
    tp = (F.col("P") - F.col("cum_pos")).cast("double")
    allp = (F.col("P") + F.col("N") - F.col("cum_pos") - F.col("cum_neg")).cast("double")
    curve = cum.select("score_column", F.col("score").alias("threshold"),
                       F.try_divide(tp, allp).alias("precision"),
                       F.try_divide(tp, F.col("P").cast("double")).alias("recall"),
                       F.try_divide(F.col("pos").cast("double"), F.col("P").cast("double")).alias("__dr"))
    ap = curve.groupBy("score_column").agg(F.sum(F.col("__dr") * F.col("precision")).alias("average_precision"))
    return curve.join(F.broadcast(ap), "score_column").select("threshold", "precision", "recall",
                                                              "average_precision")


def classification_report(df: DataFrame, label: str, prediction: str | None = None,
                          predicted=None) -> DataFrame:
    """Precision, recall, F1 and support per class (0 and 1); undefined ratios
    are 0. ``predicted`` is a 0/1 expression (or give a ``prediction``
    column)."""
    pred = predicted if predicted is not None else qcol(prediction)
    y = qcol(label).cast("int")
    stats = df.select(y.alias("y"), pred.cast("int").alias("p")).agg(
        *[F.count_if((F.col("y") == k) & (F.col("p") == k)).alias(f"tp{k}") for k in (0, 1)],
        *[F.count_if(F.col("p") == k).alias(f"pp{k}") for k in (0, 1)],
        *[F.count_if(F.col("y") == k).alias(f"s{k}") for k in (0, 1)])
    rows = []
    for k in (0, 1):
        prec = F.coalesce(F.try_divide(F.col(f"tp{k}").cast("double"), F.col(f"pp{k}").cast("double")), F.lit(0.0))
        rec = F.coalesce(F.try_divide(F.col(f"tp{k}").cast("double"), F.col(f"s{k}").cast("double")), F.lit(0.0))
        f1 = F.coalesce(F.try_divide(F.lit(2.0) * prec * rec, prec + rec), F.lit(0.0))
        rows.append(stats.select(F.lit(k).cast("int").alias("class"), prec.alias("precision"),
                                 rec.alias("recall"), f1.alias("f1"), F.col(f"s{k}").cast("bigint").alias("support")))
    return rows[0].unionByName(rows[1])
