"""Default probability as a falling step function of a score, and how far two
groups of rows differ in every column."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.functions.columns import qcol
from riskforge.operators import metrics
from riskforge.operators.profiling import numeric_columns, string_columns, unpivot_named

# Share that stands in for an empty bin, whose logarithm has no value.
EMPTY_SHARE = 0.0001
TENTHS = 10


def falling_probability(df: DataFrame, score: str, label: str, output: str = "PD") -> DataFrame:
    """Add the least-squares probability of ``label`` that never rises with ``score``.

    Learned from the rows that have both; equal scores are first pooled into one
    weighted point. Between learned scores the probability runs in a straight
    line. Rows without a score are left out; without any label it is missing.
    """
    scored = df.where(qcol(score).isNotNull())
    points = scored.where(qcol(label).isNotNull()).groupBy(qcol(score).alias("score")).agg(
        F.avg(qcol(label).cast("double")).alias("share"), F.count(F.lit(1)).cast("double").alias("rows"))
    if points.isEmpty():
        return scored.withColumn(output, F.lit(None).cast("double"))
    model = IsotonicRegression(isotonic=False, featuresCol="score", labelCol="share", weightCol="rows").fit(points)
    return model.setFeaturesCol(score).setPredictionCol(output).transform(scored)


def population_drift(df: DataFrame, label: str, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Population stability index of every column between labelled and unlabelled rows.

    Text columns have a bin per value. Numeric columns are cut at the tenths of
    the labelled values; a value's bin follows from the number of labelled values
    below it, so no quantile is computed. Missing values are a bin of their own.
    """
    spark = df.sparkSession
    numbers, texts = numeric_columns(df, (label, *exclude)), string_columns(df, (label, *exclude))
    columns = [c for c in df.columns if c in {*numbers, *texts}]
    rows = df.select(qcol(label).isNotNull().cast("int").alias("__known"), *[qcol(c) for c in columns])
    known = F.col("__known") == 1

    counts = rows.agg(F.count_if(known), F.count_if(~known),
                      *[F.count_if(qcol(c).isNull() & side) for c in columns for side in (known, ~known)]).first()
    n_known, n_new = counts[0], counts[1]
    missing = spark.createDataFrame(
        [(c, counts[2 + 2 * i], counts[3 + 2 * i]) for i, c in enumerate(columns)],
        "column_name string, known bigint, new bigint")

    bins = missing.where("known + new > 0")
    if numbers:
        below = metrics.cumulative_counts(metrics.score_counts(rows, "__known", numbers))
        tenth = F.when(F.col("P") > 0, F.least(F.expr(f"{TENTHS} * cum_pos div P"), F.lit(TENTHS - 1)))
        bins = bins.unionByName(below.groupBy(F.col("score_column").alias("column_name"), tenth.alias("bin")).agg(
            F.sum("pos").alias("known"), F.sum("neg").alias("new")).drop("bin"))
    if texts:
        values = unpivot_named(rows, [(c, qcol(c)) for c in texts], ids=[F.col("__known")])
        bins = bins.unionByName(values.where("value is not null").groupBy("column_name", "value").agg(
            F.count_if(known).alias("known"), F.count_if(~known).alias("new")).drop("value"))

    def share(count: str, total: int):
        return F.when(F.col(count) > 0, F.col(count) / F.lit(total)).otherwise(F.lit(EMPTY_SHARE))

    p, q = share("known", n_known or 1), share("new", n_new or 1)
    drift = bins.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_bins"), F.sum((q - p) * F.log(q / p)).alias("psi"))
    return missing.join(drift, "column_name", "left").select(
        "column_name", F.coalesce("n_bins", F.lit(0).cast("bigint")).alias("n_bins"),
        F.try_divide(F.col("known"), F.lit(n_known)).alias("null_share_labelled"),
        F.try_divide(F.col("new"), F.lit(n_new)).alias("null_share_unlabelled"),
        F.when(F.lit(n_known > 0 and n_new > 0), F.col("psi")).alias("psi"))
