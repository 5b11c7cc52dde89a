"""Instalment features kept current while payment rows arrive as a stream.

A running aggregation per applicant lives in the stream's state store, so a
micro-batch costs its own rows and the applicants that they touch, however long
the history is. Each batch writes the features of those applicants as the
partition ``batch_id=N`` of the output folder: an applicant's current features
are its row in the highest batch.

Exactly once: after a stop the checkpoint replays an unfinished batch with the
same files, on the state before it, and the replay overwrites its own
partition. Rows are partly aggregated before the shuffle, so one applicant with
a third of them is no hot spot.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.functions.columns import qcol
from riskforge.operators.rollup import aggregate_by_spec, finite_or_null, spec_columns
from riskforge.plans import installments
from riskforge.session import scratch_path
from riskforge.sources.tables import table_path

KEY = installments.KEY
BATCH = "batch_id"


def running_features(payments: DataFrame) -> DataFrame:
    """The columns of ``installment_features`` over a stream of payment rows.

    Streams have no distinct count; the few versions of an applicant's
    instalments are kept as a set instead.
    """
    columns = spec_columns(installments.SPEC, installments.PREFIX)
    algebraic = {c: [f for f in funcs if f != "nunique"] for c, funcs in installments.SPEC.items()}
    sets = [F.size(F.collect_set(qcol(c))).cast("long").alias(name) for c, func, name in columns if func == "nunique"]
    count = f"{installments.PREFIX}COUNT"
    features = aggregate_by_spec(installments.payment_rows(payments), KEY, algebraic, installments.PREFIX,
                                 extra=[*sets, F.count(F.lit(1)).alias(count)])
    return finite_or_null(features).select(KEY, *[name for _, _, name in columns], count)


def write_batch(folder: str, rows: DataFrame, batch_id: int) -> None:
    """Write one batch as its own partition; a replay overwrites it."""
    rows.write.mode("overwrite").parquet(os.path.join(folder, f"{BATCH}={batch_id}"))


def current_features(spark: SparkSession, folder: str, key: str = KEY) -> DataFrame:
    """The features of each applicant (or other ``key``) as of the last finished batch."""
    log = spark.read.parquet(folder)
    columns = [c for c in log.columns if c not in (key, BATCH)]
    latest = log.groupBy(key).agg(F.max_by(F.struct(*columns), BATCH).alias("latest"))
    return latest.select(key, "latest.*")


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists at ``path``, on any file system that Spark reads."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def stream_reader(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files under ``source`` (a folder, or
    one file whose folder is watched for that name)."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if not is_dir(spark, source):
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    return reader.parquet(source)


def run_stream(spark: SparkSession, source: str, output_dir: str,
               max_files_per_trigger: int | None = None) -> None:
    """Process every payment file not yet processed under ``source`` and
    stop; progress lives in ``output_dir/checkpoint``."""
    folder = os.path.join(output_dir, "features")
    query = (running_features(stream_reader(spark, source, max_files_per_trigger)).writeStream
             .outputMode("update")
             .foreachBatch(lambda rows, batch_id: write_batch(folder, rows, batch_id))
             .option("checkpointLocation", os.path.join(output_dir, "checkpoint"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def stream_installment_features(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                                source: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the payment table (or the files under ``source``) into the
    per-applicant feature table and return the table after the last batch."""
    out = output_dir or scratch_path(spark, "stream-instalments")
    run_stream(spark, source or table_path(tables_dir, "installments_payments"), out, max_files_per_trigger)
    return current_features(spark, os.path.join(out, "features"))
