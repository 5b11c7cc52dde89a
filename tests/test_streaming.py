"""Streaming jobs: the result after the whole stream equals the batch job,
whatever the batch split, across a stop, a restart and a replayed batch."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from riskforge.jobs import models
from riskforge.plans import installments
from riskforge.sources.tables import read_table
from riskforge.streaming import installments as stream_installments
from riskforge.streaming import scoring as stream_scoring


def _split_files(df, folder, parts, order_by=None):
    """Write ``df`` as ``parts`` numbered Parquet files under ``folder`` and
    return their paths in order (ranges of ``order_by`` when given)."""
    staged = folder + "-staged"
    if order_by:
        df = df.repartitionByRange(parts, order_by)
    else:
        df = df.repartition(parts)
    df.withColumn("part", F.spark_partition_id()).write.partitionBy("part").parquet(staged)
    files = []
    for name in sorted(os.listdir(staged), key=lambda s: int(s.split("=")[1]) if "=" in s else -1):
        if name.startswith("part="):
            sub = os.path.join(staged, name)
            files += sorted(os.path.join(sub, f) for f in os.listdir(sub) if f.endswith(".parquet"))
    return files


def _feed(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(folder, f"batch-{len(os.listdir(folder)):04d}.parquet"))


def _forget_commit(commits, name):
    """Remove one commit entry of a checkpoint (and its checksum file)."""
    os.remove(os.path.join(commits, name))
    crc = os.path.join(commits, f".{name}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _mismatches(a, b, key, cols, tol=1e-6):
    j = a.alias("a").join(b.alias("b"), key, "full")
    bad = F.lit(False)
    for c in cols:
        x, y = F.col(f"a.`{c}`"), F.col(f"b.`{c}`")
        same = (x.isNull() & y.isNull()) | (F.abs(x - y) <= F.lit(tol) * F.greatest(F.lit(1.0), F.abs(y)))
        bad = bad | ~F.coalesce(same, F.lit(False))
    return j.where(bad).count()


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_stream_installments_matches_batch_across_restart(spark, tables, request, tmp_path):
    d = request.getfixturevalue(tables)
    pay = read_table(spark, d, "installments_payments")
    expected = installments.installment_features(pay)
    files = _split_files(pay, str(tmp_path / "split"), 5)
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _feed(files[:2], src)
    stream_installments.run_stream(spark, src, out, max_files_per_trigger=1)
    _feed(files[2:], src)
    stream_installments.run_stream(spark, src, out, max_files_per_trigger=1)
    # Forget that the last batch finished (a stop between writing and
    # committing); the restart replays it and must not count it twice.
    commits = os.path.join(out, "checkpoint", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    _forget_commit(commits, last)
    stream_installments.run_stream(spark, src, out, max_files_per_trigger=1)
    got = stream_installments.current_features(spark, os.path.join(out, "features"))
    assert got.dtypes == expected.dtypes
    assert got.count() == expected.count()
    assert _mismatches(got, expected, "SK_ID_CURR", [c for c in expected.columns if c != "SK_ID_CURR"]) == 0


def test_stream_installments_one_batch_equals_batch_job(spark, sf001, tmp_path):
    got = stream_installments.stream_installment_features(spark, sf001, output_dir=str(tmp_path / "out"))
    expected = installments.installment_features(read_table(spark, sf001, "installments_payments"))
    assert got.count() == expected.count()
    assert _mismatches(got, expected, "SK_ID_CURR", [c for c in expected.columns if c != "SK_ID_CURR"]) == 0


def test_stream_scoring_once_per_request(spark, odd_dir, tmp_path):
    model_dir = models.compact_model_path(spark, odd_dir, output_dir=str(tmp_path / "model"))
    reqs = read_table(spark, odd_dir, "scoring_requests")
    files = _split_files(reqs, str(tmp_path / "split"), 4, order_by="received_at")
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _feed(files[:2], src)
    stream_scoring.run_stream(spark, src, model_dir, out, max_files_per_trigger=1)
    _feed(files[2:] + files[:1], src)  # a repeated delivery of the first file
    stream_scoring.run_stream(spark, src, model_dir, out, max_files_per_trigger=1)
    commits = os.path.join(out, "checkpoint", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    _forget_commit(commits, last)
    stream_scoring.run_stream(spark, src, model_dir, out, max_files_per_trigger=1)
    got = stream_scoring.scored_requests(spark, out)
    assert got.columns == ["request_id", "requested_at", "first_received_at", "PROB_1"]
    n_ids = reqs.where(F.col("request_id").isNotNull()).select("request_id").distinct().count()
    assert got.count() == n_ids == got.select("request_id").distinct().count()
    batch = models.score_requests(spark, odd_dir, model_dir=model_dir).select(
        "request_id", F.col("PROB_1").alias("expected"))
    first = reqs.groupBy("request_id").agg(F.min("received_at").alias("earliest"))
    joined = got.join(batch, "request_id").join(first, "request_id")
    assert joined.count() == n_ids
    assert joined.where(F.abs(F.col("PROB_1") - F.col("expected")) > 1e-9).count() == 0
    assert joined.where(F.col("first_received_at") != F.col("earliest")).count() == 0
