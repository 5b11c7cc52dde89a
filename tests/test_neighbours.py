"""Nearest rows and the scorecard, against plain versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskforge.jobs import scoring
from riskforge.ml import scorecard
from riskforge.operators.neighbours import nearest_rows
from riskforge.sources.tables import read_table


def by_hand(asked, known, k):
    out = set()
    for q in {r[0]: r for r in asked if r[0] is not None}.values():
        every = sorted((math.dist(q[1:], r[1:]), r[0]) for r in known if r[0] is not None)
        out |= {(q[0], i + 1, n, round(d, 9)) for i, (d, n) in enumerate(every[:k])}
    return out


@pytest.fixture(scope="module")
def points():
    rng = random.Random(5)
    known = [(i, rng.random(), rng.random() if i % 3 else -1.0, rng.random()) for i in range(1500)]
    known += [(2000 + i, 0.5, 0.5, 0.5) for i in range(300)] + [(None, 0.1, 0.1, 0.1)]
    asked = [(i, rng.random(), rng.random() if i % 4 else -1.0, rng.random()) for i in range(200)]
    return asked + [(900, 0.5, 0.5, 0.5), (None, 0.2, 0.2, 0.2), (901, 9.0, -9.0, 0.0)], known


SCHEMA = "id long, a double, b double, c double"


def test_leaves_lose_no_neighbour(spark, points):
    asked, known = points
    got = nearest_rows(spark.createDataFrame(asked, SCHEMA), spark.createDataFrame(known, SCHEMA), "id", ["a", "b", "c"], leaf_rows=60)
    assert {(r[0], r[1], r[2], round(r[3], 9)) for r in got.collect()} == by_hand(asked, known, 5)


def test_slack_bounds_every_distance(spark, points):
    asked, known = points
    got = nearest_rows(spark.createDataFrame(asked, SCHEMA), spark.createDataFrame(known, SCHEMA), "id", ["a", "b", "c"], slack=1.1, leaf_rows=60)
    true = {x[:2]: x[3] for x in by_hand(asked, known, 5)}
    rows = got.collect()
    assert len(rows) == len(true) and all(r["distance"] <= 1.1 * true[r["id"], r["rank"]] + 1e-9 for r in rows)


def test_few_or_no_known_rows(spark, points):
    asked = spark.createDataFrame(points[0][:3], SCHEMA)
    known = spark.createDataFrame(points[1][:2], SCHEMA)
    assert nearest_rows(asked, known, "id", ["a", "b", "c"]).count() == 6
    assert nearest_rows(asked, known.limit(0), "id", ["a", "b", "c"]).count() == 0
    assert nearest_rows(asked.limit(0), known, "id", ["a", "b", "c"]).count() == 0


@pytest.mark.parametrize("tables", ["sf01", "odd_dir"])
def test_similar_applicants(spark, request, tables):
    rows = scoring.similar_applicants(spark, request.getfixturevalue(tables)).toPandas()
    assert not rows.duplicated(["SK_ID_CURR", "rank"]).any() and not rows.duplicated(["SK_ID_CURR", "neighbour_id"]).any()
    share = rows.groupby("SK_ID_CURR")["neighbour_target"].transform("mean")
    assert np.allclose(share, rows["default_share"]) and (rows.groupby("SK_ID_CURR").size() == 5).all()


def test_bins_and_evidence_of_a_small_table(spark):
    rows = [(i, float(min(i, 15)), "b" if i % 2 else "a", int(i % 4 == 0)) for i in range(20)] + [(20, None, None, 1), (21, 3.0, "new", None)]
    bins = scorecard.fit_bins(spark.createDataFrame(rows, "id long, x double, t string, y int").where("y is not null"), "y", ("id",)).collect()
    x = sorted((r["bin"], r["upper"], r["n"]) for r in bins if r["column_name"] == "x" and r["bin"])
    assert x == [(i + 1, 2.0 * i + 1, 2) for i in range(7)] + [(8, 15.0, 6)]
    text = {r["level"]: r for r in bins if r["column_name"] == "t"}
    assert (text["a"]["bin"], text["b"]["bin"], text[None]["bin"]) == (1, 2, 0) and "new" not in text
    assert text["a"]["woe"] == pytest.approx(math.log((5 / 6) / (5 / 15))) and text["b"]["woe"] == pytest.approx(math.log(0.0001 / (10 / 15)))


@pytest.mark.parametrize("tables", ["sf01", "odd_dir"])
def test_card_adds_up_to_the_default_rate(spark, request, tables, scratch):
    folder = request.getfixturevalue(tables)
    card = scoring.scorecard(spark, folder, output_dir=scratch).toPandas()
    assert not card.duplicated(["column_name", "bin"]).any()
    scores = spark.read.parquet(f"{scratch}/scores").toPandas()
    assert len(scores) == read_table(spark, folder, "application").count()
    known = scores[scores["TARGET"].notna()]
    p, y = known["default_probability"], known["TARGET"]
    assert abs(p.mean() - y.mean()) < 0.01
    rate = y.mean()
    assert -(np.log(np.where(y == 1, p, 1 - p))).mean() <= -(rate * np.log(rate) + (1 - rate) * np.log(1 - rate))
    assert spark.read.json(f"{scratch}/cv").count() == 1


def test_card_of_equal_labels(spark):
    rows = spark.createDataFrame([(1, 2.0, 0), (2, 3.0, 0), (3, None, None)], "id long, x double, y int")
    card = scorecard.fit(rows, "y", ("id",))
    assert scorecard.score(rows, card).agg(F.max(scorecard.SCORE)).first()[0] == pytest.approx(0.0001)
