"""The corpus operators applied to the tables of a folder, whole tables at a time.

Each job takes a session and the folder of the Parquet tables. Where a result
would repeat texts or token lists, it has their lengths and checksums instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.llm import (bpe, decontaminate, language, near_copies, packed, periodic_runs, quality, repeated_text, sharding,
                           vector_search)
from riskforge.llm.wordids import shared_encoder
from riskforge.session import scratch_path

#: How byte-level BPE vocabularies split a text before encoding.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, in the folder that TOKENIZER_DIR names unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, up to small edits."""
    return decontaminate.find_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest is held out."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", language.held_out(F.col("doc_id")))
    model = language.fit_language_model(docs.filter("not held_out"))
    return language.label_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def corpus_language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of words per language in each source of the documents."""
    docs = _table(spark, tables_dir, "documents")
    return language.language_mix(docs, language.fit_language_model(docs))


def byte_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document in a byte-level BPE vocabulary, and checksums of ids and decoded text."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = bpe.encode_documents(_table(spark, tables_dir, "documents"), ranks, SPLIT_PATTERN)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document occurs elsewhere too, and a checksum of the rest."""
    cut = repeated_text.cut_repeats(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes, equal texts together."""
    dealt = sharding.assign_shards(_table(spark, tables_dir, "documents"), shards=8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of every document and whether it is kept."""
    return quality.judge_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near copies of every document, and its number of links."""
    return near_copies.near_copies(_table(spark, tables_dir, "documents"))


def packed_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as packed token ids, id 1 after each, and read the files back."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    folder = scratch_path(spark, "packed-ids")
    docs = _table(spark, tables_dir, "documents")
    files = packed.write_ids(docs, lambda: shared_encoder(shared.value, end_id=1), folder)
    return packed.read_ids(spark, folder, files, key_type=docs.schema["doc_id"].dataType.simpleString()).drop("ids")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every 50th vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vector_search.best_matches(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its longest one, and checksums of all runs and the collapsed text."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("-1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
