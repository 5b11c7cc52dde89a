"""Arrears episodes of every loan, kept current while monthly balances stream in.

A loan's months and days past due are a small set in the stream's state, which
repeated rows don't change. When a batch brings a row for a loan, its episodes
are found anew from that set, so a month that arrives late lengthens, joins or
cures episodes already written. Each batch writes the loans that it touched as
its own partition, which a replay after a stop overwrites.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskforge.session import scratch_path
from riskforge.sources.tables import table_path
from riskforge.streaming.installments import current_features, stream_reader, write_batch

LOAN, MONTH, LATE = "SK_ID_PREV", "MONTHS_BALANCE", "SK_DPD"
BALANCES = ("pos_cash_balance", "credit_card_balance")


def arrears_episodes(balances: DataFrame) -> DataFrame:
    """Longest runs of consecutive months in arrears of every loan.

    ``cured`` is 1 if the loan has a row for the month after. Repeated rows count
    once, a month is as late as its latest row, and rows without a loan or month
    take no part.
    """
    months = balances.where(F.col(LOAN).isNotNull() & F.col(MONTH).isNotNull()).groupBy(LOAN, MONTH).agg(
        F.coalesce(F.max(LATE), F.lit(0)).alias("late"))
    in_order = Window.partitionBy(LOAN).orderBy(MONTH)
    known = months.withColumn("next", F.lead(MONTH).over(in_order))
    # Within a run, the month and its number among late months rise together.
    late = known.where(F.col("late") > 0).withColumn("run", F.col(MONTH) - F.row_number().over(in_order))
    return late.groupBy(LOAN, "run").agg(
        F.min(MONTH).alias("first_month"), F.max(MONTH).alias("last_month"), F.max("late").alias("max_dpd"),
        F.max("next").alias("next")).select(
        LOAN, "first_month", "last_month", "max_dpd",
        F.coalesce((F.col("next") == F.col("last_month") + 1).cast("int"), F.lit(0)).alias("cured"))


def write_episodes(folder: str, loans: DataFrame, batch_id: int) -> None:
    """Write the episodes of the loans that a batch touched."""
    months = loans.select(LOAN, F.inline("months"))
    per_loan = arrears_episodes(months).groupBy(LOAN).agg(
        F.collect_list(F.struct("first_month", "last_month", "max_dpd", "cured")).alias("episodes"))
    write_batch(folder, per_loan, batch_id)


def run_stream(spark: SparkSession, sources: list[str], output_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Process every balance file not yet processed and stop; progress lives in ``output_dir/checkpoint``."""
    first, *rest = [stream_reader(spark, source, max_files_per_trigger).select(LOAN, MONTH, LATE) for source in sources]
    for other in rest:
        first = first.union(other)
    loans = first.where(F.col(LOAN).isNotNull()).groupBy(LOAN).agg(F.collect_set(F.struct(MONTH, LATE)).alias("months"))
    folder = os.path.join(output_dir, "episodes")
    loans.writeStream.outputMode("update") \
        .foreachBatch(lambda batch, number: write_episodes(folder, batch, number)) \
        .option("checkpointLocation", os.path.join(output_dir, "checkpoint")) \
        .trigger(availableNow=True).start().awaitTermination()


def current_episodes(spark: SparkSession, output_dir: str) -> DataFrame:
    """All episodes as of the last finished batch."""
    return current_features(spark, os.path.join(output_dir, "episodes"), LOAN).select(LOAN, F.inline("episodes"))


def stream_arrears_episodes(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                            sources: list[str] | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream both balance tables (or the files under ``sources``) and return the list of episodes afterwards."""
    out = output_dir or scratch_path(spark, "stream-arrears")
    run_stream(spark, sources or [table_path(tables_dir, name) for name in BALANCES], out, max_files_per_trigger)
    return current_episodes(spark, out)


STREAM_ARREARS_EPISODES_SQL = """
WITH r AS (SELECT SK_ID_PREV, MONTHS_BALANCE AS m, SK_DPD AS d FROM pos_cash_balance
           UNION ALL SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM credit_card_balance),
k AS (SELECT SK_ID_PREV, m, max(d) AS d FROM r GROUP BY ALL),
late AS (SELECT *, m - row_number() OVER (PARTITION BY SK_ID_PREV ORDER BY m) AS run FROM k WHERE d > 0),
e AS (SELECT SK_ID_PREV, min(m) AS first_month, max(m) AS last_month, max(d) AS max_dpd FROM late GROUP BY SK_ID_PREV, run)
SELECT e.*, CAST(EXISTS (SELECT 1 FROM k WHERE k.SK_ID_PREV = e.SK_ID_PREV AND k.m = e.last_month + 1) AS INTEGER) AS cured FROM e
"""
