"""Boosted trees with a Spark job for each level: the library's trees, whatever the partitions, and early stopping."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from riskforge.ml import learners
from riskforge.ml.matrix import model_matrix


@pytest.fixture(scope="module")
def rows(spark):
    """A made-up signal with noise over features of few values, one of them constant."""
    rng = np.random.default_rng(11)
    x = np.column_stack([rng.integers(0, 12, (1500, 4)), np.ones(1500)]).astype(float)
    y = (x[:, 0] + x[:, 1] * (x[:, 2] > 5) + 4 * rng.normal(size=1500) > 9).astype(float)
    table = spark.createDataFrame([(i, float(t), r.tolist()) for i, (t, r) in enumerate(zip(y, x))], "id long, label double, x array<double>")
    return table.repartition(3).select("id", "label", array_to_vector("x").alias("features")).cache()


def scores(model, rows, column):
    return np.array([r[0] for r in model.transform(rows).orderBy("id").select(column).collect()])


def test_trees_are_those_of_the_library(rows):
    ours = learners.make("boosted_trees", rounds=12, learning_rate=0.2, max_depth=3).fit(rows)
    theirs = learners.gbt(12, 0.2, 3).fit(rows)
    assert np.allclose(scores(ours, rows, "p1"), scores(theirs, rows, vector_to_array("probability")[1]), atol=1e-9)
    assert np.allclose(ours.featureImportances.toArray()[:4], theirs.featureImportances.toArray()[:4], atol=1e-6)
