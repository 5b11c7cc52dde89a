"""Turn a table of documents into training tokens, a written table at a time.

``STAGES`` are applied in order. Each takes the documents that the stage before
kept and returns those that it keeps, with the same columns; the last returns
token ids. Every stage's result is written, so a lost executor or a later run
starts from the last written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.llm import bpe, decontaminate, jobs, language, near_copies, repeated_text
from riskforge.session import scratch_path

ROW = "_row_key"


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, or so mixed that no language has a third of the words.

    Without any labelled language nothing is known about mixtures, and all documents with a letter stay.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    labelled = language.label_languages(docs, model)
    return labelled.filter((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 1 / 3)).select(docs.columns)


def _with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a key that tells rows apart even if their ids are null or repeated."""
    return docs.withColumn(ROW, F.struct("doc_id", F.xxhash64(*docs.columns).alias("hash")))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    keyed = _with_row_key(docs)
    classes = near_copies.near_copies(keyed, key=ROW)
    first = classes.filter(F.col(ROW) == F.col("class_id")).select(ROW).distinct()
    return keyed.join(first, ROW, "left_semi").dropDuplicates([ROW]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur elsewhere; documents of which nothing is left go."""
    cut = repeated_text.cut_repeats(docs).filter("n_removed < n_bytes or n_bytes = 0")
    return (cut.withColumn("text", repeated_text.whole_characters(F.col("kept")))
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item of at least five words; shorter ones occur in clean texts too."""
    keyed = _with_row_key(docs)
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontaminate.find_items(keyed, items, key=ROW).filter(F.col("n_words") >= decontaminate.SHORT).select(ROW).distinct()
    return keyed.join(found, ROW, "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    ranks = bpe.read_ranks(jobs.tokenizer_file("byte_bpe_50k.tiktoken"))
    return bpe.encode_documents(docs, ranks, jobs.SPLIT_PATTERN).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("languages", keep_known_languages),
    ("near copies", keep_one_near_copy),
    ("repeated passages", cut_repeated_passages),
    ("benchmark items", drop_benchmark_items),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
