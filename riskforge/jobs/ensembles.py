"""Jobs over gathered prediction files: soft and hard votes, a weighted blend
written as a submission, and side-by-side alignment.

The files arrive as one table ``(file_name, SK_ID_CURR, TARGET)``; repeated
identical rows within a file count once, and a key with two different scores
in one file stops the job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskforge.operators import ensemble
from riskforge.session import scratch_path
from riskforge.sources.predictions import read_gathered_files, write_gathered_files, write_predictions
from riskforge.sources.tables import read_table


def _preds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ensemble.clean_predictions(read_table(spark, tables_dir, "prediction_files"))


def soft_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-weight mean score per applicant over the files containing it."""
    return ensemble.soft_vote(_preds(spark, tables_dir))


def hard_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Majority vote (score above 0.5) per applicant; a tie gives 0."""
    return ensemble.hard_vote(_preds(spark, tables_dir))


def blend_predictions(spark: SparkSession, tables_dir: str, weights: dict[str, float] | None = None,
                      output_dir: str | None = None) -> DataFrame:
    """Weighted average of the prediction files (files in byte order of name;
    default weights 1..n), written as CSV with a header, with the weights used
    written beside it, under ``output_dir`` (a fresh folder by default, never
    the input folder)."""
    preds = _preds(spark, tables_dir)
    names = ensemble.sources_of(preds)
    w = weights or {n: float(i + 1) for i, n in enumerate(names)}
    out = ensemble.blend(preds, w, names[0])
    root = output_dir or scratch_path(spark, "blend")
    write_predictions(out, os.path.join(root, "submission"))
    spark.createDataFrame(sorted(w.items()), "file_name string, weight double") \
        .coalesce(1).write.mode("overwrite").option("header", True).csv(os.path.join(root, "weights"))
    return out


def align_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all files side by side (``TARGET1..n`` in byte order of
    file name) for every applicant of the first file."""
    preds = _preds(spark, tables_dir)
    return ensemble.align(preds, ensemble.sources_of(preds))


def prediction_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely the scores and rankings of every two prediction files agree.
    The files are written to a folder of CSV files and read back from it."""
    folder = scratch_path(spark, "prediction-files")
    write_gathered_files(read_table(spark, tables_dir, "prediction_files"), folder)
    preds = read_gathered_files(spark, folder)
    return ensemble.correlations(preds, ensemble.sources_of(preds))


_DEDUP = "(SELECT DISTINCT file_name, SK_ID_CURR, TARGET FROM prediction_files)"

SOFT_VOTE_SQL = f"""
SELECT SK_ID_CURR, avg(TARGET) AS TARGET, CAST(count(*) AS INTEGER) AS n_members FROM {_DEDUP} GROUP BY SK_ID_CURR
"""

HARD_VOTE_SQL = f"""
WITH v AS (SELECT SK_ID_CURR, CAST(count(*) FILTER (WHERE TARGET > 0.5) AS INTEGER) AS votes_for,
                  CAST(count(*) AS INTEGER) AS n_members FROM {_DEDUP} GROUP BY SK_ID_CURR)
SELECT SK_ID_CURR, votes_for, n_members, votes_for / n_members AS vote_share,
       CASE WHEN votes_for > n_members / 2.0 THEN 1 ELSE 0 END AS TARGET
FROM v
"""

BLEND_PREDICTIONS_SQL = f"""
WITH d AS {_DEDUP},
f AS (SELECT file_name, CAST(row_number() OVER (ORDER BY file_name) AS DOUBLE) AS w
      FROM (SELECT DISTINCT file_name FROM d)),
n AS (SELECT count(*) AS n, sum(w) AS tw FROM f),
first AS (SELECT file_name FROM f ORDER BY w LIMIT 1),
g AS (SELECT d.SK_ID_CURR, sum(f.w * d.TARGET) AS wp, count(*) AS k,
             bool_or(d.file_name = (SELECT file_name FROM first)) AS in_first
      FROM d JOIN f ON d.file_name = f.file_name GROUP BY d.SK_ID_CURR)
SELECT SK_ID_CURR, CASE WHEN k = (SELECT n FROM n) THEN wp / (SELECT tw FROM n) END AS TARGET
FROM g WHERE in_first
"""

PREDICTION_CORRELATIONS_SQL = """
WITH s AS (SELECT file_name AS f, SK_ID_CURR AS k, avg(DISTINCT TARGET) AS v FROM prediction_files GROUP BY ALL),
files AS (SELECT DISTINCT f FROM s),
p AS (SELECT x.f AS a, y.f AS b, x.v, y.v AS w FROM s x JOIN s y ON x.k = y.k AND x.f < y.f),
r AS (SELECT *, rank() OVER (PARTITION BY a, b ORDER BY v) + (count(*) OVER (PARTITION BY a, b, v) - 1) / 2 AS rv,
             rank() OVER (PARTITION BY a, b ORDER BY w) + (count(*) OVER (PARTITION BY a, b, w) - 1) / 2 AS rw FROM p)
SELECT x.f AS file_a, y.f AS file_b, count(r.v) AS n_common,
       CASE WHEN min(v) < max(v) AND min(w) < max(w) THEN corr(v, w) END AS pearson,
       CASE WHEN min(v) < max(v) AND min(w) < max(w) THEN corr(rv, rw) END AS spearman,
       avg(abs(v - w)) AS mean_abs_diff
FROM files x JOIN files y ON x.f < y.f LEFT JOIN r ON r.a = x.f AND r.b = y.f GROUP BY x.f, y.f
"""

SQL_CASES = [
    (prediction_correlations, PREDICTION_CORRELATIONS_SQL),
    (soft_vote, SOFT_VOTE_SQL),
    (hard_vote, HARD_VOTE_SQL),
    (blend_predictions, BLEND_PREDICTIONS_SQL),
]
