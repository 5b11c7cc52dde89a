"""Group spelling variants of the words of a corpus.

Two words are near if one inserted, removed or replaced character turns one
into the other. They are found by a permuterm index: all rotations of every
word, with a mark at its end, are sorted. With the edited character turned to
the end of the rotation and left out, near words have the same prefix, so a
scan over the sorted prefixes finds them all. Such a group has one word for
each letter of the alphabet at most, however large the vocabulary is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskforge.llm.bytetext import slices
from riskforge.session import scratch_path

#: Runs of Latin letters, accented ones included (and the two signs between them).
WORD = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: Ends a word in its rotations; no word may contain it.
_END = "$"
#: Different words that a task counts before it hands them on.
_HELD = 200_000


def fold(word: str) -> str:
    """``word`` with A to Z in lower case and all else as it is."""
    return word.translate(_LOWER)


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``, its number of occurrences in all texts, for every folded word."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(found: Counter) -> pa.RecordBatch:
            folded: Counter = Counter()
            for word, n in found.items():
                folded[fold(word)] += n
            return pa.RecordBatch.from_arrays([pa.array(folded.keys(), pa.string()), pa.array(folded.values(), pa.int64())],
                                              names=["word", "n"])

        found: Counter = Counter()
        for part in slices(batches, "text"):
            for body in part.column("text"):
                found.update(WORD.findall(body.as_py() or ""))
            if len(found) > _HELD:
                yield counted(found)
                found.clear()
        yield counted(found)

    return (docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def near_words(words: DataFrame) -> DataFrame:
    """Number and best of the near words of every word that has any: word, n_near, near, near_n.

    ``words`` has one row for each word, with its count n. The best is the most
    frequent one, and of several the first in code-point order.
    """
    size = F.length("word")
    place = words.withColumn("at", F.explode(F.sequence(F.lit(0), size)))
    turned = lambda skipped: F.concat(F.col("word").substr(F.col("at") + skipped + 1, size), F.lit(_END),
                                      F.col("word").substr(F.lit(1), F.col("at")))
    # Leaving out any of several equal letters in a row gives the same word, so only the first counts as removed.
    first = F.col("word").substr(F.col("at"), F.lit(1)) != F.col("word").substr(F.col("at") + 1, F.lit(1))
    rotations = place.select("word", "n", F.explode(F.array(
        F.struct(turned(0).alias("prefix"), F.lit("whole").alias("kind")),
        F.when(F.col("at") < size, F.struct(turned(1).alias("prefix"), F.when((F.col("at") == 0) | first, "removed")
                                            .otherwise("replaced").alias("kind"))))).alias("turned")) \
        .filter("turned is not null").select("word", "n", "turned.*")
    group = (Window.partitionBy("prefix").orderBy(F.desc("n"), "word")
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    met = rotations.withColumn("met", F.collect_list(F.struct("word", "n", "kind")).over(group)).filter("size(met) > 1")
    near = F.filter("met", lambda x: (x["word"] != F.col("word")) & (
        (F.col("kind") != "whole") & (x["kind"] != "whole") | (F.col("kind") == "removed") | (x["kind"] == "removed")))
    return (met.select("word", near.alias("near")).filter("size(near) > 0")
            .groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), F.min(F.struct(
                (-F.col("near")[0]["n"]).alias("n"), F.col("near")[0]["word"].alias("word"))).alias("best"))
            .select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its forms lead to, for rows (word, form) without circles.

    Every round doubles the steps taken; each is a written table.
    """
    spark = forms.sparkSession

    def kept(df: DataFrame) -> DataFrame:
        path = scratch_path(spark, "last-forms")
        df.write.parquet(path)
        return spark.read.parquet(path)

    now = kept(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not now.filter("moved").isEmpty():
        further = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        now = kept(now.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
    return now.select("word", "root")


def group_spellings(docs: DataFrame, text: str = "text", letters: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """One row for each word of at least ``letters`` letters that occurs ``least`` times or more.

    ``form`` is its most frequent near word, if that is at least ``times`` as
    frequent (2 or more), and ``root`` what forms lead to in the end, or the word
    itself. Also n, n_near (number of near words) and form_n (count of ``form``).
    Words are runs of Latin letters, with A to Z in lower case. Null texts have
    none, and every one of repeated rows counts.
    """
    if times < 2:
        raise ValueError("times must be 2 or more")
    spark = docs.sparkSession
    path = scratch_path(spark, "word-counts")
    count_words(docs, text).filter((F.length("word") >= letters) & (F.col("n") >= least)).write.parquet(path)
    words = spark.read.parquet(path)
    path = scratch_path(spark, "near-words")
    frequent = F.col("near_n") >= times * F.col("n")
    (words.join(near_words(words), "word", "left").select(
        "word", F.when(frequent, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("near_n")).alias("form_n"))).write.parquet(path)
    grouped = spark.read.parquet(path)
    roots = last_forms(grouped.filter("form is not null"))
    return grouped.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
