"""Requests are scored like the feature-table rows of their applicants."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from riskforge.jobs import models
from riskforge.ml import boosting
from riskforge.plans.applicant import COMPACT_INPUTS


@pytest.fixture(scope="module")
def tables(spark, sf001, tmp_path_factory):
    """The smallest tables, with made-up requests."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in os.listdir(sf001):
        if name not in ("scoring_requests.parquet", "request_applicants.parquet"):
            shutil.copy(os.path.join(sf001, name), folder)
    app = spark.read.parquet(f"{folder}/application.parquet")
    keys = [r[0] for r in app.where("CODE_GENDER <> 'XNA'").select("SK_ID_CURR").orderBy("SK_ID_CURR").limit(12).collect()]
    day = F.timestamp_seconds(F.lit(1_770_000_000) + F.col("late") * 60).alias("received_at")
    inputs = [F.col(c).cast("double").alias(c) for c in COMPACT_INPUTS]
    own = app.where(F.col("SK_ID_CURR").isin(keys)).select(F.col("SK_ID_CURR").alias("request_id"), F.lit(0).alias("late"), *inputs)
    later = own.withColumns({"late": F.lit(5), "AMT_CREDIT": F.lit(1.0)})  # resent with other values
    bare = own.limit(1).withColumns({c: F.lit(None).cast("double") for c in COMPACT_INPUTS}).withColumn("request_id", F.lit(7).cast("long"))
    requests = own.union(later).union(bare).union(bare.withColumn("request_id", F.lit(8).cast("long")))
    requests.select("request_id", day.alias("requested_at"), day, *COMPACT_INPUTS).write.parquet(f"{folder}/scoring_requests.parquet")
    spark.createDataFrame([(k, k) for k in keys[:10]] + [(7, keys[0]), (keys[10], -5)], "request_id long, SK_ID_CURR long") \
        .write.parquet(f"{folder}/request_applicants.parquet")
    return folder, keys


def test_own_values_give_the_own_score(spark, tables, scratch):
    folder, keys = tables
    models.save_history_model(spark, folder, scratch)
    got = {r["request_id"]: r for r in models.score_requests_with_history(spark, folder, history_dir=scratch).collect()}
    assert set(got) == {*keys, 7, 8}
    assert {k for k, r in got.items() if r["model"] == "full"} == {*keys[:10], 7}
    assert got[8]["SK_ID_CURR"] is None and got[keys[10]]["SK_ID_CURR"] == -5
    assert all(0 <= r["PROB_1"] <= 1 and r["PROB_0"] + r["PROB_1"] == pytest.approx(1) for r in got.values())
    matrix = models._matrix(spark, folder)
    rows = boosting.Vote.load(spark, scratch).score(matrix.frame.where(F.col("SK_ID_CURR").isin(keys[:10])), "SK_ID_CURR")
    assert {r["SK_ID_CURR"]: r["TARGET"] for r in rows.collect()} == pytest.approx({k: got[k]["PROB_1"] for k in keys[:10]})
