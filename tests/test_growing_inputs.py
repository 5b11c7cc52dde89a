"""Steps that must hold when tables, levels and histories grow, or a batch fails half-way."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskforge import session
from riskforge.jobs import features, models, reports
from riskforge.ml import evaluation
from riskforge.operators import cleaning, encoding, metrics
from riskforge.plans import previous
from riskforge.sources.tables import read_table
from riskforge.streaming import installments as stream


def test_many_levels_get_label_codes(spark):
    df = spark.range(5000).select(F.concat(F.lit("level "), "id").alias("x"))
    coded = encoding.label_encode(df, encoding.fit_vocabularies(df, ["x"]))
    assert sorted(r["x"] for r in coded.collect()) == list(range(5000))


def test_share_keeps_the_first_and_the_frequent_levels(spark):
    rows = [("a", 5)] + [("b", 10)] * 50 + [("c", 9)] * 48 + [("d", 10)]
    df = spark.createDataFrame(rows, "x string, n int")
    assert encoding.fit_vocabularies(df, ["x", "n"], min_share=0.02) == {"x": ["a", "b", "c"], "n": ["5", "9", "10"]}


def test_earlier_applications_with_many_levels(spark, sf001):
    prev = read_table(spark, sf001, "previous_application")
    plain = previous.previous_application_features(prev)
    many = prev.withColumn("SHOP", F.concat(F.lit("shop "), F.pmod(F.xxhash64("SK_ID_PREV"), F.lit(5000))))
    wide = previous.previous_application_features(many)
    assert wide.count() == plain.count()
    assert set(plain.columns) == {c for c in wide.columns if "SHOP" not in c}


def test_narrowed_quantiles_are_exact(spark, monkeypatch):
    rng = np.random.default_rng(1)
    rows = [(float(a), int(b), None, float(i % 2)) for i, (a, b) in
            enumerate(zip(rng.normal(size=3000) ** 3, rng.integers(0, 9, 3000)))] + [(None, None, None, None)]
    df = spark.createDataFrame(rows, "a double, b int, c double, d double").repartition(7)
    monkeypatch.setattr(cleaning, "GATHERED_ROWS", 10)
    monkeypatch.setattr(cleaning, "GATHERED_VALUES", 20)
    probs = [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]
    got = cleaning.fit_quantiles(df, ["a", "b", "c", "d"], probs, accuracy=100)
    for i, c in enumerate("abd"):
        want = np.quantile([r["abcd".index(c)] for r in rows[:-1]], probs)
        assert got[c] == pytest.approx(list(want), rel=1e-12), c
    assert got["c"] == [None] * len(probs)


def test_score_without_values_has_a_row(spark):
    df = spark.createDataFrame([(1, 0.9, None), (0, 0.1, None)], "y int, s double, t double")
    got = {r["score_column"]: tuple(r)[1:] for r in metrics.roc_auc(df, "y", ["s", "t"]).collect()}
    assert got == {"s": (1, 1, 1.0), "t": (0, 0, None)}


def test_stream_restarts_after_a_first_batch_without_files(spark, sf001, scratch):
    os.makedirs(os.path.join(scratch, "features", "batch_id=0"))
    got = stream.stream_installment_features(spark, sf001, output_dir=scratch)
    want = features.installment_features(spark, sf001)
    assert got.count() == want.count()
    assert got.agg(F.sum("NEW_INSTAL_COUNT")).first() == want.agg(F.sum("NEW_INSTAL_COUNT")).first()


def test_training_goes_on_past_a_bad_round(spark):
    """A made-up signal with noise: the holdout loss rises now and then before its best round."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 3))
    y = (x[:, 0] + x[:, 1] * x[:, 2] + rng.normal(size=400) > 0).astype(float)
    df = spark.createDataFrame([(float(t), *map(float, r)) for t, r in zip(y, x)], "y double, a double, b double, c double")
    from pyspark.ml.feature import VectorAssembler
    data = VectorAssembler(inputCols=["a", "b", "c"], outputCol=evaluation.VEC).transform(df) \
        .withColumnRenamed("y", evaluation.Y).repartition(1).cache()
    part = F.pmod(F.xxhash64("a"), F.lit(4)) == 0
    rounds, auc = models.stop_early(data.where(~part), data.where(part), max_rounds=40, patience=8)
    assert 1 <= rounds <= 40 and auc > 0.6


def test_loan_counts_are_close(spark, sf01):
    pays = read_table(spark, sf01, "installments_payments").where("SK_ID_CURR is not null")
    exact = pays.groupBy("SK_ID_CURR").agg(F.countDistinct("SK_ID_PREV").alias("n"))
    rows = reports.approx_previous_loan_counts(spark, sf01).join(exact, "SK_ID_CURR").collect()
    assert len(rows) == exact.count() and all(abs(r["n_loans"] - r["n"]) <= max(2, 0.15 * r["n"]) for r in rows)


def test_bureau_features_have_one_row_per_applicant(spark, sf001):
    got = features.bureau_features(spark, sf001)
    want = read_table(spark, sf001, "bureau").where("SK_ID_CURR is not null").select("SK_ID_CURR").distinct()
    assert got.count() == want.count() == got.select("SK_ID_CURR").distinct().count()


def test_one_hot_auto_counts_every_row(spark, sf001):
    rows = features.one_hot_auto(spark, sf001).where("table_name = 'pos_cash_balance'").collect()
    assert sum(r["n_rows"] for r in rows) == read_table(spark, sf001, "pos_cash_balance").count()


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://somewhere:7077"
        getConf = staticmethod(dict)

    class Session:
        sparkContext = Context()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_dir(Session())


def test_ranges_take_one_pass(spark):
    """Values between the ends may only show across partitions; NaN is the largest value."""
    nan, read = float("nan"), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(0.0, 1.0, None, 5, 1.0), (1.0, 1.0, None, 6, nan), (1.0, None, None, 7, 2.0), (2.0, 3.0, None, None, None)]
    schema = "a double, two double, none double, whole long, odd double"
    table = spark.createDataFrame(rows, schema).repartitionByRange(2, "a", F.col("odd")).mapInArrow(counted, schema)
    found = encoding.fit_minmax(table, table.columns)
    assert found.pop("odd")[0] == 1.0
    assert found == {"a": (0.0, 2.0), "two": None, "none": None, "whole": (5.0, 7.0)}
    assert read.value == len(rows)
