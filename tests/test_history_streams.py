"""Streams over the history tables: what they keep written equals the batch
result, also after a restart and a replayed batch."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from riskforge.plans.feature_table import feature_table
from riskforge.sources.tables import LENDING_TABLES, read_table
from riskforge.streaming import arrears, features
from tests.oracle import check_against_sql
from tests.test_streaming import _feed, _forget_commit, _mismatches, _split_files


def forget_last(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    _forget_commit(commits, max((f for f in os.listdir(commits) if f.isdigit()), key=int))


def test_episodes_of_one_loan(spark):
    rows = [(1, -6, 5), (1, -5, 9), (1, -4, 0), (1, -2, 3), (1, -2, 3), (1, -2, 1), (2, -1, 0), (None, -1, 7), (3, 0, None), (3, -1, 4)]
    got = arrears.arrears_episodes(spark.createDataFrame(rows, "SK_ID_PREV long, MONTHS_BALANCE int, SK_DPD int")).collect()
    assert {tuple(r) for r in got} == {(1, -6, -5, 9, 1), (1, -2, -2, 3, 0), (3, -1, -1, 4, 1)}


def test_episodes_do_not_depend_on_arrival(spark, sf001, odd_dir, tmp_path):
    for name, folder in (("plain", sf001), ("odd", odd_dir)):
        sources, files = [], []
        for table in arrears.BALANCES:
            rows = read_table(spark, folder, table)
            files.append(_split_files(rows, str(tmp_path / name / f"{table}-split"), 3))
            sources.append(str(tmp_path / name / table))
        out = str(tmp_path / name / "out")
        for part in (slice(2, 3), slice(0, 2)):
            for parts, source in zip(files, sources):
                _feed(parts[part], source)
            arrears.run_stream(spark, sources, out, max_files_per_trigger=1)
        forget_last(os.path.join(out, "checkpoint"))
        arrears.run_stream(spark, sources, out)
        check_against_sql(arrears.current_episodes(spark, out), arrears.STREAM_ARREARS_EPISODES_SQL, folder)


def test_written_feature_table_equals_the_batch_one(spark, sf001, tmp_path):
    sources, out = {}, str(tmp_path / "out")
    files = {name: _split_files(read_table(spark, sf001, name), str(tmp_path / f"{name}-split"), 2) for name in features.HISTORIES}
    for name, parts in files.items():
        sources[name] = str(tmp_path / name)
        _feed(parts[:1], sources[name])
    features.take_in(spark, sources, out)
    for name, parts in files.items():
        _feed(parts[1:], sources[name])
    features.take_in(spark, sources, out, max_files_per_trigger=1)
    for name in ("bureau", "bureau_balance"):
        forget_last(os.path.join(out, "checkpoints", name))
    got = features.stream_feature_table(spark, sf001, out, sources)
    check_against_sql(got, features.STREAM_FEATURE_TABLE_SQL, sf001)
    written = spark.read.parquet(f"{features.latest_version(spark, out)}/features")
    expected = feature_table({name: read_table(spark, sf001, name) for name in LENDING_TABLES})
    assert set(written.columns) == set(expected.columns) and written.count() == expected.count()
    numbers = [f.name for f in expected.schema if f.dataType.typeName() != "string" and f.name != "SK_ID_CURR"]
    assert _mismatches(written, expected.select(*[F.col(f"`{c}`") for c in expected.columns]), "SK_ID_CURR", numbers) == 0
