"""Credit scorecard: points per column and value range, which add up to a default probability.

Every column is cut into bins, and a bin's weight of evidence tells how much
more often it is found among defaulting applicants than among others. One
logistic regression weighs the columns against each other, so the card stays a
short table: base points plus one entry per column.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskforge.functions.columns import qcol, quoted, sql_double
from riskforge.ml import evaluation
from riskforge.operators import metrics, splits
from riskforge.operators.calibration import EMPTY_SHARE, TENTHS
from riskforge.operators.profiling import numeric_columns, string_columns, unpivot_named
from riskforge.session import cut_lineage

BASE = "(base)"
SCORE = "default_probability"
#: Keeps columns that say the same from cancelling each other with large weights.
PENALTY = 0.01
#: Bins up to which the values of text columns are sent to every task instead of shuffling the rows for each column.
SENT_BINS = 100_000


def fit_bins(labelled: DataFrame, label: str, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Bins of every column with their counts and weight of evidence.

    Numbers are cut at the tenths of their values, a value at a cut point lying
    below it; text has a bin for each value in byte order; bin 0 is a missing value.
    """
    numbers, texts = numeric_columns(labelled, (label, *exclude)), string_columns(labelled, (label, *exclude))
    bad = qcol(label) == 1
    total, defaults, *missing = labelled.agg(
        F.count(F.lit(1)), F.count_if(bad),
        *[F.count_if(qcol(c).isNull() & side) for c in numbers + texts for side in (bad, ~bad)]).first()
    bins = labelled.sparkSession.createDataFrame(
        [(c, 0, None, None, missing[2 * i], missing[2 * i + 1]) for i, c in enumerate(numbers + texts)],
        "column_name string, bin int, upper double, level string, pos bigint, neg bigint").where("pos + neg > 0")
    if numbers:
        values = metrics.cumulative_counts(metrics.score_counts(labelled, label, numbers))
        tenth = F.expr(f"least({TENTHS} * (cum_pos + cum_neg) div (P + N), {TENTHS - 1})")
        ranges = values.groupBy(F.col("score_column").alias("column_name"), tenth.alias("tenth")).agg(
            F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.max("score").alias("top"))
        place = F.row_number().over(Window.partitionBy("column_name").orderBy("tenth"))
        bins = bins.unionByName(ranges.select(
            "column_name", place.alias("bin"), F.when(F.col("tenth") < TENTHS - 1, F.col("top")).alias("upper"),
            F.lit(None).cast("string").alias("level"), "pos", "neg"))
    if texts:
        levels = unpivot_named(labelled, [(c, qcol(c)) for c in texts], ids=[bad.alias("bad")]).where("value is not null") \
            .groupBy("column_name", F.col("value").alias("level")).agg(
                F.count_if("bad").alias("pos"), F.count_if(~F.col("bad")).alias("neg"))
        place = F.row_number().over(Window.partitionBy("column_name").orderBy("level"))
        bins = bins.unionByName(levels.select("column_name", place.alias("bin"), F.lit(None).cast("double").alias("upper"),
                                              "level", "pos", "neg"))

    def share(count: str, of: int):
        return F.when(F.col(count) > 0, F.col(count) / F.lit(of or 1)).otherwise(F.lit(EMPTY_SHARE))

    return bins.select("column_name", "bin", "upper", "level", (F.col("pos") + F.col("neg")).alias("n"),
                       F.col("pos").alias("n_default"), F.log(share("pos", defaults) / share("neg", total - defaults)).alias("woe"))


def look_up(df: DataFrame, bins: DataFrame, value: str) -> tuple[DataFrame, list[str]]:
    """``df`` with the ``value`` of the bin that each column falls into, 0 without a bin; and the names of these columns.

    Ranges of numbers are few and become expressions; values of text are joined.
    """
    send = F.broadcast if bins.count() <= SENT_BINS else (lambda found: found)
    texts = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    columns = sorted(r[0] for r in bins.where(F.col("column_name") != BASE).select("column_name").distinct().collect())
    ranges: dict[str, list] = {c: [] for c in columns}
    for r in bins.where("level is null").orderBy("bin").collect():
        if r["column_name"] != BASE:
            ranges[r["column_name"]].append(r)
    exprs, joined = [], df
    for c in columns:
        missing = next((r[value] for r in ranges[c] if r["bin"] == 0), 0.0)
        name = quoted(f"{value}::{c}")
        if c in texts:
            found = bins.where((F.col("column_name") == c) & F.col("level").isNotNull()).select(
                F.col("level").alias(f"level::{c}"), F.col(value).alias(f"found::{c}"))
            joined = joined.join(send(found), qcol(c) == qcol(f"level::{c}"), "left")
            exprs.append(f"CASE WHEN {quoted(c)} IS NULL THEN {sql_double(missing)} ELSE coalesce({quoted(f'found::{c}')}, 0D) END AS {name}")
        else:
            cases = [f"WHEN {quoted(c)} IS NULL THEN {sql_double(missing)}"]
            cases += [f"WHEN {quoted(c)} <= {sql_double(r['upper'])} THEN {sql_double(r[value])}" if r["upper"] is not None
                      else f"WHEN true THEN {sql_double(r[value])}" for r in ranges[c] if r["bin"] > 0]
            exprs.append(f"CASE {' '.join(cases)} ELSE 0D END AS {name}")
    return joined.selectExpr(*[quoted(c) for c in df.columns], *exprs), [f"{value}::{c}" for c in columns]


def fit(df: DataFrame, label: str, exclude: tuple[str, ...] = ()) -> DataFrame:
    """The scorecard learned from the rows of ``df`` that have a ``label``.

    One row for each column and bin, and the row ``(base)``. If all labels are
    equal, only the base counts; without any label the card is an even chance.
    """
    labelled = df.where(qcol(label).isNotNull())
    bins = cut_lineage(fit_bins(labelled, label, exclude))
    total, defaults = labelled.agg(F.count(F.lit(1)), F.count_if(qcol(label) == 1)).first()
    weights: dict[str, float] = {}
    if 0 < defaults < total:
        rows, names = look_up(labelled, bins, "woe")
        rows = VectorAssembler(inputCols=names, outputCol="features").transform(
            rows.select((qcol(label) == 1).cast("double").alias("label"), *[qcol(c) for c in names]))
        model = LogisticRegression(regParam=PENALTY, maxIter=200).fit(cut_lineage(rows.select("label", "features")))
        weights = {c.removeprefix("woe::"): float(w) for c, w in zip(names, model.coefficients)}
        base = float(model.intercept)
    else:
        rate = min(max(defaults / total, EMPTY_SHARE), 1 - EMPTY_SHARE) if total else 0.5
        base = math.log(rate / (1 - rate))
    spark = df.sparkSession
    learned = spark.createDataFrame(list(weights.items()), "column_name string, weight double")
    first = spark.createDataFrame([(BASE, 0, None, None, total, defaults, 0.0, base)],
                                  "column_name string, bin int, upper double, level string, n bigint, n_default bigint, woe double, points double")
    points = F.col("woe") * F.coalesce("weight", F.lit(0.0))
    return first.unionByName(bins.join(F.broadcast(learned), "column_name", "left").withColumn("points", points).drop("weight"))


def score(df: DataFrame, card: DataFrame) -> DataFrame:
    """``df`` with the default probability that the card gives each row."""
    base = card.where(F.col("column_name") == BASE).first()["points"]
    rows, names = look_up(df, card, "points")
    total = " + ".join([sql_double(base), *(quoted(c) for c in names)])
    return rows.selectExpr(*[quoted(c) for c in df.columns], f"1 / (1 + exp(-({total}))) AS {SCORE}")


def cross_validated_auc(df: DataFrame, key: str, label: str, k: int = 3, seed: int = 1) -> float | None:
    """Mean AUC of cards that are learned without the fold that they score."""
    labelled = df.where(qcol(label).isNotNull())
    folds = cut_lineage(splits.stratified_folds(labelled, key, label, k, seed))

    def one(fold: int) -> float | None:
        card = cut_lineage(fit(folds.where(F.col("fold") != fold), label, (key, "fold")))
        return evaluation.auc(score(folds.where(F.col("fold") == fold), card), label, SCORE)

    found = [a for a in evaluation.in_parallel([lambda f=f: one(f) for f in range(k)]) if a is not None]
    return sum(found) / len(found) if found else None
