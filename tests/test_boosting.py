"""Trees fitted in one stage: exact splits, held-out rows, parts and tasks, and what is built on them."""

import dataclasses

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from riskforge.ml import boosting, evaluation
from riskforge.ml.boosting import Settings, Vote
from riskforge.ml.matrix import model_matrix

NAMES = ["a", "b", "c", "d", "same"]


@pytest.fixture(scope="module")
def matrix(spark):
    """A made-up signal with noise, missing values and a constant column; some rows have no label."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1200, 4)).round(2)
    y = (x[:, 0] + x[:, 1] * x[:, 2] + rng.normal(size=1200) > 0.8).astype(int)
    rows = [(i, None if i % 10 == 0 else int(t), *(None if rng.random() < 0.05 else float(v) for v in r), 1.0)
            for i, (t, r) in enumerate(zip(y, x))]
    table = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, " + ", ".join(f"{n} double" for n in NAMES))
    return model_matrix(table.repartition(3))


@pytest.fixture(scope="module")
def rows(matrix):
    return boosting.prepare(matrix)


def scores(fit, stage):
    return {r["key"]: r["score"] for r in fit.scores.where(F.col("stage") == stage).collect()}


def test_first_split_is_the_best_of_all(rows):
    tree = boosting.fit(rows, Settings(rounds=1, max_depth=1, l2=1.0)).trees.trees[0]
    data = rows.data.collect()
    x, y = np.array([r["features"] for r in data]), np.array([r["label"] for r in data])
    p = y.mean()
    g, h = p - y, np.full(len(y), p * (1 - p))

    def saved(column, cut):
        left = x[:, column] <= cut
        return sum(g[s].sum()**2 / (h[s].sum() + 1) for s in (left, ~left)) - g.sum()**2 / (h.sum() + 1)

    best = max((saved(c, cut), c, cut) for c, cuts in enumerate(rows.cuts) for cut in cuts)
    assert (tree["feature"][0], tree["threshold"][0]) == best[1:] and np.isclose(tree["gain"][0], best[0])


def test_tasks_parts_and_stages_do_not_change_a_fit(rows, monkeypatch):
    settings = Settings(rounds=12, max_depth=4, feature_share=0.6)
    want = boosting.fit(rows, settings, held_out=1, stages=[5])
    monkeypatch.setattr(boosting, "ROUNDS_PER_JOB", 5)
    monkeypatch.setattr(boosting, "_MESSAGE_BYTES", 4000)
    got = boosting.fit(dataclasses.replace(rows, tasks=3), settings, held_out=1, stages=[5])
    short = boosting.fit(rows, dataclasses.replace(settings, rounds=5), held_out=1)
    resumed = boosting.fit(rows, settings, held_out=1, start=short.trees)
    for a, b in ((scores(want, 12), scores(got, 12)), (scores(want, 5), scores(got, 5)), (scores(want, 5), scores(short, 5)),
                 (scores(want, 12), scores(resumed, 12))):
        assert len(a) == 1080 and a.keys() == b.keys() and all(np.isclose(a[k], b[k], atol=1e-9) for k in a)


def test_sums_of_several_tasks_are_exact(rows):
    one, three = (boosting.fit(dataclasses.replace(rows, tasks=t), Settings(rounds=6, max_depth=4)).trees.trees for t in (1, 3))
    assert all(np.array_equal(a[k], b[k]) for a, b in zip(one[:1], three[:1]) for k in a)
    assert all(np.array_equal(a["feature"], b["feature"]) for a, b in zip(one, three))


def test_cores_that_share_the_features_do_not_change_a_fit(rows):
    settings = Settings(rounds=12, max_depth=5, feature_share=0.6)
    one, three = (boosting.fit(rows, settings, held_out=1, cores=c) for c in (1, 3))
    assert len(three.trees.trees) == 12 and scores(one, 12) == scores(three, 12)
    assert all(np.array_equal(a[k], b[k]) for a, b in zip(one.trees.trees, three.trees.trees) for k in a)


def test_side_by_side_fits_keep_their_order(rows, monkeypatch):
    monkeypatch.setattr(boosting, "_CELLS_PER_CORE", 1000)
    wanted = [(Settings(rounds=2, max_depth=2), 0, [1]), (Settings(rounds=7, max_depth=3), None, []), (Settings(rounds=4), 2, [])]
    for (settings, held_out, stages), got in zip(wanted, boosting.fit_all(rows, wanted), strict=True):
        alone = boosting.fit(rows, settings, held_out, stages)
        assert sorted(got.scores.collect()) == sorted(alone.scores.collect())


def test_coded_rows_take_the_same_ways_through_trees(rows):
    packing = boosting._packing(rows.cuts)
    trees = boosting.fit(rows, Settings(rounds=4, max_depth=4)).trees
    codes = {r["key"]: list(r["codes"]) for r in rows.coded.collect()}
    data = rows.data.collect()
    values = packing.values(np.array([codes[r["key"]] for r in data], dtype=np.uint8).T, rows.cuts)
    assert np.array_equal(trees.margins(values), trees.margins(np.array([r["features"] for r in data])))


def test_features_of_few_bins_share_a_code():
    widths = np.array([2, 33, 1, 7, 2, 5, 3, 2])
    packing = boosting._Codes(widths)
    bins = np.random.default_rng(1).integers(0, widths, (500, len(widths)), dtype=np.uint8)
    codes = packing.pack(bins)
    assert codes.shape == (2, 500)
    for column in np.flatnonzero(widths > 1):
        assert np.array_equal(packing.bins(codes, np.arange(500), np.full(500, column)), bins[:, column])


def test_a_fit_is_spread_only_if_it_must_be():
    assert [boosting.task_count(n, 600, 12) for n in (0, 345_000, 2_000_000, 90_000_000)] == [1, 1, 3, 12]


def test_held_out_rows_are_not_learned(rows):
    other = rows.data.withColumn("label", F.when(F.col("fold") == 2, 1 - F.col("label")).otherwise(F.col("label")))
    fits = [boosting.fit(dataclasses.replace(rows, data=d), Settings(rounds=8), held_out=2) for d in (rows.data, other)]
    assert scores(fits[0], 8) == pytest.approx(scores(fits[1], 8))


def test_ranks_like_the_library_learner(rows, matrix):
    train = VectorAssembler(inputCols=NAMES, outputCol="features").transform(matrix.labelled()) \
        .join(rows.data.select(F.col("key").alias("SK_ID_CURR"), "fold", "label"), "SK_ID_CURR").cache()
    model = GBTClassifier(maxIter=30, stepSize=0.1, maxDepth=3, seed=1).fit(train.where("fold <> 0"))
    theirs = evaluation.auc(evaluation.score(model, train.where("fold = 0")))
    ours = evaluation.auc(boosting.fit(rows, Settings(rounds=30, max_depth=3), 0).scores.where("fold = 0"), "label", "score")
    assert ours > 0.7 and ours > theirs - 0.03


def test_only_allowed_features_are_used(rows):
    trees = boosting.fit(rows, boosting.with_columns(Settings(rounds=5), [3, 1])).trees
    assert set(np.flatnonzero(trees.gains(5))) <= {1, 3}
