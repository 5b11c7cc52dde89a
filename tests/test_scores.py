"""Calibrated, compared and explained scores, on rows worked out by hand and by
the laws that hold for any table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskforge.jobs import models
from riskforge.operators import calibration, ensemble
from riskforge.plans.applicant import compact_features
from riskforge.sources.tables import read_table


def test_probability_never_rises_and_is_straight_between_scores(spark):
    rows = [(0.1, 1), (0.2, 0), (0.3, 1), (0.4, 0), (0.35, None), (0.05, None), (0.9, None), (None, 1)]
    df = spark.createDataFrame(rows, "score double, label int")
    got = {r["score"]: r["PD"] for r in calibration.falling_probability(df, "score", "label").collect()}
    assert got == pytest.approx({0.1: 1, 0.2: 0.5, 0.3: 0.5, 0.4: 0, 0.35: 0.25, 0.05: 1, 0.9: 0})
    unlabelled = calibration.falling_probability(df.where("label is null"), "score", "label")
    assert [r["PD"] for r in unlabelled.collect()] == [None] * 3


def test_drift_of_a_constant_column_is_zero_and_of_an_empty_group_missing(spark):
    df = spark.createDataFrame([(1, 7, "a"), (0, 7, "b"), (None, 7, "c")], "label int, same int, text string")
    got = {r["column_name"]: r for r in calibration.population_drift(df, "label").collect()}
    assert got["same"]["psi"] == 0 and got["same"]["n_bins"] == 1
    assert got["text"]["n_bins"] == 3 and got["text"]["psi"] > 1
    alone = calibration.population_drift(df.where("label is not null"), "label").first()
    assert alone["psi"] is None and alone["null_share_unlabelled"] is None and alone["null_share_labelled"] == 0


def test_agreement_of_prediction_files(spark):
    rows = [("a", 1, 0.1), ("a", 2, 0.2), ("a", 3, 0.3), ("a", 3, 0.3), ("b", 1, 0.2), ("b", 2, 0.3), ("b", 3, 0.7),
            ("c", 1, 0.5), ("c", 2, 0.5), ("d", 9, 0.1)]
    df = spark.createDataFrame(rows, "file_name string, SK_ID_CURR long, TARGET double")
    got = {(r[0], r[1]): tuple(r)[2:] for r in ensemble.correlations(df, ["a", "b", "c", "d"]).collect()}
    assert len(got) == 6
    assert got["a", "b"] == pytest.approx((3, 0.944911, 1, 0.2), abs=1e-6)
    assert got["a", "c"] == (2, None, None, pytest.approx(0.35))
    assert got["a", "d"] == (0, None, None, None)
    assert ensemble.correlations(df, ["a"]).collect() == []


def test_contributions_add_up_to_the_score(spark, sf01, scratch):
    path = models.compact_model_path(spark, sf01, output_dir=scratch)
    rows = models.explain_scores(spark, sf01, model_dir=path).cache()
    wanted = compact_features(read_table(spark, sf01, "application")).where("TARGET is null").drop("TARGET")
    assert rows.count() == 10 * wanted.count()
    sums = rows.groupBy("SK_ID_CURR").agg(F.sum("contribution").alias("moved"), F.first("score").alias("p"))
    base = sums.select((F.log(F.col("p") / (1 - F.col("p"))) - F.col("moved")).alias("base"))
    low, high = base.agg(F.min("base"), F.max("base")).first()
    assert high - low < 1e-9
    values = wanted.unpivot("SK_ID_CURR", [F.col(c).cast("double").alias(c) for c in wanted.columns[1:]], "feature", "v")
    both = rows.join(values, ["SK_ID_CURR", "feature"])
    assert both.where(F.col("value").eqNullSafe(F.col("v"))).count() == rows.count()
    by_rank = rows.orderBy("SK_ID_CURR", "rank").limit(10).collect()
    assert [r["rank"] for r in by_rank] == list(range(1, 11))
    assert [r["contribution"] for r in by_rank] == sorted((r["contribution"] for r in by_rank), reverse=True)
