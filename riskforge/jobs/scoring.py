"""Scores that a person can check: by similar applicants with a known outcome, and by a scorecard."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskforge.functions.columns import qcol
from riskforge.ml import scorecard as cards
from riskforge.operators.neighbours import nearest_rows
from riskforge.operators.rollup import finite_or_null
from riskforge.plans.applicant import COMPACT_FEATURES, compact_features
from riskforge.session import cut_lineage, scratch_path
from riskforge.sources.tables import read_table

KEY, LABEL = "SK_ID_CURR", "TARGET"


def similar_applicants(spark: SparkSession, tables_dir: str, k: int = 5, slack: float = 1.1) -> DataFrame:
    """The ``k`` most similar labelled applicants of every unlabelled one, and their default share.

    Similar are those at a small distance in the compact features, each scaled to
    [0, 1], missing values at -1. Distances are exact; a nearer neighbour is
    missed only if it is less than ``slack`` times nearer.
    """
    rows = finite_or_null(compact_features(read_table(spark, tables_dir, "application")))
    ends = rows.agg(*[f(F.col(c).cast("double")).alias(f"{name}{c}") for c in COMPACT_FEATURES
                      for name, f in (("low", F.min), ("high", F.max))]).first()

    def scaled(c: str):
        low, high = ends[f"low{c}"], ends[f"high{c}"]
        same = low is None or low == high
        value = F.lit(0.0) if same else (F.col(c).cast("double") - F.lit(low)) / F.lit(high - low)
        return F.when(F.col(c).isNull(), F.lit(-1.0)).otherwise(value).alias(c)

    rows = rows.select(KEY, LABEL, *[scaled(c) for c in COMPACT_FEATURES])
    known = rows.where(F.col(LABEL).isNotNull())
    found = nearest_rows(rows.where(F.col(LABEL).isNull()), known, KEY, COMPACT_FEATURES, k, slack)
    outcome = known.select(F.col(KEY).alias("neighbour_id"), F.col(LABEL).alias("neighbour_target")).dropDuplicates(["neighbour_id"])
    return found.join(outcome, "neighbour_id").select(
        KEY, "rank", "neighbour_id", "distance", "neighbour_target",
        F.avg(F.col("neighbour_target").cast("double")).over(Window.partitionBy(KEY)).alias("default_share"))


def scorecard(spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 3) -> DataFrame:
    """Points for every applicant column and value range, adding up to a default probability.

    Writes the card, the probability of every applicant and the cross-validated
    AUC under ``output_dir``.
    """
    out = output_dir or scratch_path(spark, "scorecard")
    app = read_table(spark, tables_dir, "application")
    card = cards.fit(app, LABEL, exclude=(KEY,))
    card.write.mode("overwrite").parquet(os.path.join(out, "card"))
    card = spark.read.parquet(os.path.join(out, "card"))
    cards.score(app, card).select(KEY, LABEL, qcol(cards.SCORE)).write.mode("overwrite").parquet(os.path.join(out, "scores"))
    auc = cards.cross_validated_auc(cut_lineage(app), KEY, LABEL, k)
    spark.createDataFrame([(auc,)], "cv_auc double").write.mode("overwrite").json(os.path.join(out, "cv"))
    return card
