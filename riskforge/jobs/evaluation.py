"""Model-free evaluation jobs over the external scores of applicants, and the
seeded splits used by every model.

The external scores ``EXT_SOURCE_k`` are high for good applicants, so the
risk score of a row is ``1 - EXT_SOURCE_k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.operators import calibration, metrics, splits
from riskforge.sources.tables import column_names, read_table

KEY, LABEL = "SK_ID_CURR", "TARGET"
EXT_SOURCES = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]


def _risk(c: str):
    return F.lit(1.0) - F.col(c)


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of each external score against the default label."""
    app = read_table(spark, tables_dir, "application")
    return metrics.roc_auc(app, LABEL, {c: _risk(c) for c in EXT_SOURCES})


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """False and true positive rates at every threshold of ``1 - EXT_SOURCE_2``."""
    app = read_table(spark, tables_dir, "application")
    return metrics.roc_curve(app, LABEL, {"EXT_SOURCE_2": _risk("EXT_SOURCE_2")})


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and average precision of ``1 - EXT_SOURCE_2``."""
    app = read_table(spark, tables_dir, "application")
    return metrics.pr_curve(app, LABEL, {"EXT_SOURCE_2": _risk("EXT_SOURCE_2")})


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support when ``EXT_SOURCE_2 < 0.5``
    predicts default."""
    app = read_table(spark, tables_dir, "application").where(
        F.col(LABEL).isNotNull() & F.col("EXT_SOURCE_2").isNotNull())
    return metrics.classification_report(app, LABEL, predicted=(F.col("EXT_SOURCE_2") < 0.5).cast("int"))


def holdout_split(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    """Seeded, unstratified 80/20 split of labelled applicants."""
    app = read_table(spark, tables_dir, "application").where(F.col(LABEL).isNotNull())
    return app.select(KEY, splits.holdout_flag(KEY, seed, 0.2).alias("holdout"))


def stratified_folds(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 1) -> DataFrame:
    """Class-balanced folds ``0..k-1`` of labelled applicants."""
    app = read_table(spark, tables_dir, "application").where(F.col(LABEL).isNotNull()).select(KEY, LABEL)
    return splits.stratified_folds(app, KEY, LABEL, k, seed).select(KEY, "fold")


def calibrate_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default probability of every applicant with an ``EXT_SOURCE_2``, which
    never rises as that score improves."""
    app = read_table(spark, tables_dir, "application").select(KEY, "EXT_SOURCE_2", LABEL)
    return calibration.falling_probability(app, "EXT_SOURCE_2", LABEL).drop(LABEL)


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far applicants to be scored differ from labelled ones, per column."""
    return calibration.population_drift(read_table(spark, tables_dir, "application"), LABEL, exclude=(KEY,))


_COUNTS = """
WITH s AS (
  SELECT '{name}' AS score_column, 1 - {name} AS score, TARGET AS y FROM application
  WHERE TARGET IS NOT NULL AND {name} IS NOT NULL),
c AS (SELECT score_column, score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg
      FROM s GROUP BY ALL),
r AS (SELECT *, coalesce(sum(pos) OVER w, 0) AS cum_pos, coalesce(sum(neg) OVER w, 0) AS cum_neg,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N
      FROM c WINDOW w AS (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
"""

ROC_AUC_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM ({_COUNTS.format(name=c)}
SELECT '{c}' AS score_column, CAST(coalesce(max(P), 0) AS BIGINT) AS n_pos, CAST(coalesce(max(N), 0) AS BIGINT) AS n_neg,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos * (cum_neg + 0.5 * neg)) / (max(P) * max(N)) END AS auc
FROM r)""" for c in EXT_SOURCES)

ROC_CURVE_SQL = _COUNTS.format(name="EXT_SOURCE_2") + """
SELECT score AS threshold, (N - cum_neg) / N AS fpr, (P - cum_pos) / P AS tpr FROM r
"""

PR_CURVE_SQL = _COUNTS.format(name="EXT_SOURCE_2") + """
, q AS (SELECT score, (P - cum_pos) / (P + N - cum_pos - cum_neg) AS precision, (P - cum_pos) / P AS recall,
               pos / P AS dr FROM r)
SELECT score AS threshold, precision, recall, sum(dr * precision) OVER () AS average_precision FROM q
"""

CLASSIFICATION_REPORT_SQL = """
WITH s AS (SELECT TARGET AS y, CASE WHEN EXT_SOURCE_2 < 0.5 THEN 1 ELSE 0 END AS p FROM application
           WHERE TARGET IS NOT NULL AND EXT_SOURCE_2 IS NOT NULL),
k AS (SELECT 0 AS class UNION ALL SELECT 1),
m AS (SELECT k.class, count(*) FILTER (WHERE s.y = k.class AND s.p = k.class) AS tp,
             count(*) FILTER (WHERE s.p = k.class) AS pp, count(*) FILTER (WHERE s.y = k.class) AS support
      FROM k LEFT JOIN s ON TRUE GROUP BY k.class),
r AS (SELECT class, CASE WHEN pp > 0 THEN tp / pp ELSE 0.0 END AS precision,
             CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall, support FROM m)
SELECT CAST(class AS INTEGER) AS class, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
       CAST(support AS BIGINT) AS support
FROM r
"""

# The first 8 hex digits of md5('seed:key') as a fraction of 2^32.
_HASH = "CAST(('0x' || substr(md5('1:' || CAST(SK_ID_CURR AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0"

HOLDOUT_SPLIT_SQL = f"SELECT SK_ID_CURR, {_HASH} < 0.2 AS holdout FROM application WHERE TARGET IS NOT NULL"

STRATIFIED_FOLDS_SQL = f"""
SELECT SK_ID_CURR, CAST((row_number() OVER (PARTITION BY TARGET ORDER BY {_HASH}, SK_ID_CURR) - 1) % 3 AS INTEGER) AS fold
FROM application WHERE TARGET IS NOT NULL
"""

# The mean over the runs of scores a..b that hold a score: the lowest, over a, of the highest, over b.
CALIBRATE_SCORE_SQL = """
WITH s AS (SELECT EXT_SOURCE_2 AS x, count(*) AS w, sum(TARGET) AS y FROM application
           WHERE TARGET IS NOT NULL AND EXT_SOURCE_2 IS NOT NULL GROUP BY x),
r AS (SELECT *, row_number() OVER o AS i, sum(w) OVER o AS cw, sum(y) OVER o AS cy FROM s WINDOW o AS (ORDER BY x)),
m AS (SELECT a.i AS a, b.i AS b, (b.cy - a.cy + a.y) / (b.cw - a.cw + a.w) AS mean FROM r a JOIN r b ON a.i <= b.i),
t AS (SELECT a, b AS i, max(mean) OVER (PARTITION BY a ORDER BY b DESC) AS top FROM m),
f AS (SELECT any_value(x) AS x, min(top) AS pd FROM t JOIN r USING (i) GROUP BY i)
SELECT SK_ID_CURR, EXT_SOURCE_2,
       CASE WHEN lo.x IS NULL THEN hi.pd WHEN hi.x IS NULL OR hi.x = lo.x THEN lo.pd
            ELSE lo.pd + (hi.pd - lo.pd) * (EXT_SOURCE_2 - lo.x) / (hi.x - lo.x) END AS PD
FROM application ASOF LEFT JOIN f lo ON EXT_SOURCE_2 >= lo.x ASOF LEFT JOIN f hi ON EXT_SOURCE_2 <= hi.x
WHERE EXT_SOURCE_2 IS NOT NULL
"""

_NUMBERS = [c for c in column_names("application", "numeric") if c not in (KEY, LABEL)]
_TEXTS = column_names("application", "string")

FEATURE_DRIFT_SQL = f"""
WITH g AS (SELECT count(TARGET) AS l, count(*) - count(TARGET) AS u FROM application),
num AS (UNPIVOT (SELECT TARGET IS NOT NULL AS lab, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _NUMBERS)}
                 FROM application) ON {", ".join(_NUMBERS)} INTO NAME c VALUE v),
txt AS (UNPIVOT (SELECT TARGET IS NOT NULL AS lab, {", ".join(_TEXTS)} FROM application)
        ON {", ".join(_TEXTS)} INTO NAME c VALUE v),
o AS (SELECT c, v, row_number() OVER (PARTITION BY c ORDER BY v) AS i, count(*) OVER (PARTITION BY c) AS n
      FROM num WHERE lab),
cuts AS (SELECT DISTINCT c, cut FROM (SELECT c, k, min(v) AS cut FROM o, range(1, 10) r(k) WHERE 10 * i >= k * n
                                      GROUP BY c, k)),
b AS (SELECT c, lab, CAST((SELECT count(*) FROM cuts WHERE cuts.c = num.c AND cut < v) AS VARCHAR) AS bin FROM num
      UNION ALL SELECT c, lab, v FROM txt),
names AS (SELECT unnest([{", ".join(f"'{c}'" for c in _NUMBERS + _TEXTS)}]) AS c),
full_bins AS (SELECT c, count(*) FILTER (WHERE lab) AS l, count(*) FILTER (WHERE NOT lab) AS u FROM b GROUP BY c, bin),
nulls AS (SELECT names.c, any_value(g.l) - coalesce(sum(f.l), 0) AS l, any_value(g.u) - coalesce(sum(f.u), 0) AS u
          FROM names CROSS JOIN g LEFT JOIN full_bins f ON f.c = names.c GROUP BY names.c),
shares AS (SELECT c, CASE WHEN x.l > 0 THEN x.l / g.l ELSE 0.0001 END AS p,
                  CASE WHEN x.u > 0 THEN x.u / g.u ELSE 0.0001 END AS q
           FROM (SELECT * FROM full_bins UNION ALL SELECT * FROM nulls WHERE l + u > 0) x, g)
SELECT c AS column_name, count(*) AS n_bins, any_value(nulls.l / g.l) AS null_share_labelled,
       any_value(nulls.u / g.u) AS null_share_unlabelled, sum((q - p) * ln(q / p)) AS psi
FROM shares JOIN nulls USING (c), g GROUP BY c
"""

SQL_CASES = [
    (calibrate_score, CALIBRATE_SCORE_SQL),
    (feature_drift, FEATURE_DRIFT_SQL),
    (roc_auc, ROC_AUC_SQL),
    (roc_curve, ROC_CURVE_SQL),
    (pr_curve, PR_CURVE_SQL),
    (classification_report, CLASSIFICATION_REPORT_SQL),
    (holdout_split, HOLDOUT_SPLIT_SQL),
    (stratified_folds, STRATIFIED_FOLDS_SQL),
]
