"""Combining prediction sets: soft and hard votes, weighted blends, and
side-by-side alignment.

Prediction sets arrive as one long table ``(source, key, score)``, e.g. a
folder of CSV files read in one scan with the file name as the source. Each
combination is a single aggregation per key, so no set is ever joined to
another row by row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskforge.operators.ordered import quantile_bucket, rank_and_running_totals

SOURCE, KEY, SCORE = "file_name", "SK_ID_CURR", "TARGET"


class ConflictingScores(ValueError):
    """A source gives one key two different scores."""


def clean_predictions(preds: DataFrame, source: str = SOURCE, key: str = KEY,
                      score: str = SCORE, check: bool = True) -> DataFrame:
    """Drop exact repeats within a source; with ``check``, fail when a key has
    two different scores in one source."""
    distinct = preds.select(source, key, score).dropDuplicates([source, key, score])
    if check:
        bad = distinct.groupBy(source, key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(5).collect()
        if bad:
            raise ConflictingScores(
                "keys with two different scores in one source: "
                + ", ".join(f"{r[source]!r}/{r[key]}" for r in bad))
    return distinct


def sources_of(preds: DataFrame, source: str = SOURCE) -> list[str]:
    """Distinct sources in ascending byte order (a bounded list: one entry per
    prediction file)."""
    names = [r[0] for r in preds.select(source).distinct().collect()]
    return sorted(names, key=lambda s: s.encode("utf-8"))


def soft_vote(preds: DataFrame, key: str = KEY, score: str = SCORE) -> DataFrame:
    """Mean score per key over the sources that contain it."""
    return preds.groupBy(key).agg(F.avg(score).alias(score),
                                  F.count(F.lit(1)).cast("int").alias("n_members"))


def hard_vote(preds: DataFrame, key: str = KEY, score: str = SCORE, cut: float = 0.5) -> DataFrame:
    """Majority class per key; a tie gives class 0, the vote share is the
    score."""
    g = preds.groupBy(key).agg(F.count_if(F.col(score) > F.lit(cut)).cast("int").alias("votes_for"),
                               F.count(F.lit(1)).cast("int").alias("n_members"))
    return g.select(key, "votes_for", "n_members",
                    (F.col("votes_for") / F.col("n_members")).alias("vote_share"),
                    F.when(F.col("votes_for") > F.col("n_members") / F.lit(2.0), F.lit(1)).otherwise(F.lit(0))
                    .cast("int").alias(score))


def blend(preds: DataFrame, weights: Mapping[str, float], first: str, source: str = SOURCE,
          key: str = KEY, score: str = SCORE) -> DataFrame:
    """Weighted mean ``sum(w*p) / sum(w)`` per key of the ``first`` source;
    missing when any weighted source lacks the key. Keys only in other
    sources are absent."""
    spark = preds.sparkSession
    wdf = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], f"{source} string, __w double")
    n = len(weights)
    total_w = float(sum(weights.values()))
    g = (preds.join(F.broadcast(wdf), source, "inner")
         .groupBy(key)
         .agg(F.sum(F.col("__w") * F.col(score)).alias("__wp"),
              F.count(F.lit(1)).alias("__n"),
              F.max(F.col(source) == F.lit(first)).alias("__in_first")))
    return g.where(F.col("__in_first")).select(
        key, F.when(F.col("__n") == F.lit(n), F.col("__wp") / F.lit(total_w)).alias(score))


def align(preds: DataFrame, names: Sequence[str], source: str = SOURCE, key: str = KEY,
          score: str = SCORE, prefix: str = "TARGET") -> DataFrame:
    """One column per source (``{prefix}1..n`` in ``names`` order) for every
    key of the first source; missing where a source lacks the key."""
    index = {n: i + 1 for i, n in enumerate(names)}
    spark = preds.sparkSession
    idx = spark.createDataFrame(list(index.items()), f"{source} string, __i int")
    tagged = preds.join(F.broadcast(idx), source, "inner")
    wide = tagged.groupBy(key).agg(
        *[F.max(F.when(F.col("__i") == F.lit(i), F.col(score))).alias(f"{prefix}{i}") for i in index.values()],
        F.max(F.col("__i") == F.lit(1)).alias("__in_first"))
    return wide.where(F.col("__in_first")).drop("__in_first")


def _with_mean_rank(df: DataFrame, value: str, group: str, output: str) -> DataFrame:
    """Add the rank of ``value`` within ``group``; equal values share their mean rank."""
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("__n"))
    framed, bucket = quantile_bucket(counts, value, [group])
    below = rank_and_running_totals(framed, bucket, [value], ["__n"], [group])
    ranks = below.select(group, value, (F.col("cum___n") + (F.col("__n") + 1) / 2).alias(output))
    return df.join(ranks, [group, value])


def correlations(preds: DataFrame, names: Sequence[str], source: str = SOURCE, key: str = KEY,
                 score: str = SCORE) -> DataFrame:
    """Agreement of every pair of sources over the keys that both score.

    A key's score is the mean of its distinct scores in a source. Each key's
    scores are laid side by side first, so keys meet in one shuffle and a pair
    of sources costs a row per key. Linear and rank correlation are missing if a
    source scores all common keys alike.
    """
    numbered = [(i, a, b) for i, (a, b) in enumerate(combinations(names, 2))]
    pairs = preds.sparkSession.createDataFrame(numbered, "pair int, file_a string, file_b string")
    scores = preds.select(source, key, score).distinct().groupBy(source, key).agg(F.avg(score).alias("s"))
    by_source = scores.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct(source, "s"))).alias("scores"))
    sides = [F.struct(F.lit(i).alias("pair"), F.col("scores")[F.lit(a)].alias("a"), F.col("scores")[F.lit(b)].alias("b"))
             for i, a, b in numbered]
    pair_type = "array<struct<pair: int, a: double, b: double>>"
    common = by_source.select(F.inline(F.array(*sides).cast(pair_type) if sides else F.lit(None).cast(pair_type))).dropna()
    ranked = _with_mean_rank(_with_mean_rank(common, "a", "pair", "rank_a"), "b", "pair", "rank_b")
    varied = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))

    def correlation(x: str, y: str) -> Column:
        return F.when(varied, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))

    found = ranked.groupBy("pair").agg(
        F.count(F.lit(1)).alias("n"), correlation("a", "b").alias("pearson"),
        correlation("rank_a", "rank_b").alias("spearman"), F.avg(F.abs(F.col("a") - F.col("b"))).alias("mean_abs_diff"))
    return pairs.join(found, "pair", "left").select(
        "file_a", "file_b", F.coalesce("n", F.lit(0).cast("bigint")).alias("n_common"), "pearson", "spearman", "mean_abs_diff")
