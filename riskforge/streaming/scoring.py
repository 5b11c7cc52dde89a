"""Score loan requests continuously, once per request id.

The ids seen so far live in the stream's state store. A micro-batch keeps the
earliest delivery of every id that is new; a resend or repeated delivery adds
nothing and leaves the first receipt time as it was. New requests are scored
with the saved compact model and written as partition ``batch_id=N`` of the
output table, which a batch replayed after a stop overwrites, so no request is
lost or written twice. Late requests are never dropped: there is no watermark.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riskforge.session import scratch_path
from riskforge.streaming.installments import stream_reader, write_batch
from riskforge.sources.tables import table_path

KEY = "request_id"
OUTPUT_COLUMNS = [KEY, "requested_at", "first_received_at", "PROB_1"]


def _first_delivery(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if not state.exists:
        state.update((True,))
        yield pd.concat(list(frames)).sort_values("received_at", kind="stable").head(1)


def first_deliveries(requests: DataFrame) -> DataFrame:
    """The stream's earliest delivery of every request id, in the batch that
    brings the id for the first time. Rows without an id are left out."""
    return requests.where(F.col(KEY).isNotNull()).groupBy(KEY).applyInPandasWithState(
        _first_delivery, requests.schema, "seen boolean", "append", GroupStateTimeout.NoTimeout)


def score_batch(model: PipelineModel, folder: str, new: DataFrame, batch_id: int) -> None:
    """Score the new requests of one batch into partition ``batch_id``."""
    scored = model.transform(new.withColumn("first_received_at", F.col("received_at")))
    write_batch(folder, scored.select(*OUTPUT_COLUMNS), batch_id)


def run_stream(spark: SparkSession, source: str, model_dir: str, output_dir: str,
               max_files_per_trigger: int | None = None) -> None:
    """Score every request file not yet processed under ``source`` and stop;
    progress lives in ``output_dir/checkpoint``."""
    model = PipelineModel.load(model_dir)
    table = os.path.join(output_dir, "scored")
    query = (first_deliveries(stream_reader(spark, source, max_files_per_trigger)).writeStream
             .foreachBatch(lambda new, batch_id: score_batch(model, table, new, batch_id))
             .option("checkpointLocation", os.path.join(output_dir, "checkpoint"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def scored_requests(spark: SparkSession, output_dir: str) -> DataFrame:
    """The output table of the stream (without its batch partition column)."""
    return spark.read.parquet(os.path.join(output_dir, "scored")).select(*OUTPUT_COLUMNS)


def stream_score_requests(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          model_dir: str | None = None, source: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Train and save the compact model unless ``model_dir`` is given, stream
    the scoring requests through it and return the scored table."""
    from riskforge.jobs.models import compact_model_path

    path = model_dir or compact_model_path(spark, tables_dir)
    out = output_dir or scratch_path(spark, "stream-scoring")
    run_stream(spark, source or table_path(tables_dir, "scoring_requests"), path, out, max_files_per_trigger)
    return scored_requests(spark, out)
