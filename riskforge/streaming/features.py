"""The wide feature table kept current while its six history tables stream in.

Each history is a stream of its own, with its own checkpoint. The two longest
ones, instalment payments and monthly credit statuses, are running aggregations
in the stream's state, so old rows are never read again. Rows of the other four
are appended to a log, since levels and outlier fences are learned from all of
them. A batch replayed after a stop overwrites its own partition.

After every round of new files the feature table is joined anew and written as
the next version: its ranges are learned over all applicants, so any new row may
move every value. Readers take the latest finished version; older ones stay until
someone removes them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.functions.columns import qcol
from riskforge.plans import balances, bureau, previous
from riskforge.plans import feature_table as wide
from riskforge.plans.applicant import clean_applicants
from riskforge.session import scratch_path
from riskforge.sources.tables import LENDING_TABLES, read_table, table_path
from riskforge.streaming.installments import BATCH, current_features, is_dir, running_features, stream_reader, write_batch

KEY, LABEL = wide.KEY, wide.LABEL
HISTORIES = [name for name in LENDING_TABLES if name != "application"]
#: Histories of which only running aggregates are kept.
RUNNING = {"installments_payments": running_features, "bureau_balance": bureau.status_history_features}
#: Unscaled history columns that tell how much of each history has arrived.
PROGRESS = ["BB_SK_ID_CURR_COUNT", "BB_MONTHS_BALANCE_COUNT_SUM", "BB_NEW_CRITICAL_STATUS_SUM", "PREV_SK_ID_PREV_NUNIQUE",
            "POS_COUNT", "POS_SK_DPD_MAX", "CC_COUNT", "CC_BAL_AMT_BALANCE_MAX", "NEW_INSTAL_COUNT", "NEW_INSTAL_NEW_DPD_MAX"]


def take_in(spark: SparkSession, sources: dict[str, str], output_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Process every history file not yet processed, all histories side by side, and stop."""
    running = []
    try:
        for name in HISTORIES:
            rows = stream_reader(spark, sources[name], max_files_per_trigger)
            folder = os.path.join(output_dir, "histories", name)
            writer = (RUNNING[name](rows).writeStream.outputMode("update") if name in RUNNING else rows.writeStream)
            running.append(writer.foreachBatch(lambda batch, number, folder=folder: write_batch(folder, batch, number))
                           .option("checkpointLocation", os.path.join(output_dir, "checkpoints", name))
                           .trigger(availableNow=True).start())
        for query in running:
            query.awaitTermination()
    finally:
        for query in running:
            query.stop()


def rollups(spark: SparkSession, output_dir: str) -> list[DataFrame]:
    """The per-applicant rollups of everything taken in so far, in join order."""
    def log(name: str) -> DataFrame:
        return spark.read.parquet(os.path.join(output_dir, "histories", name)).drop(BATCH)

    def latest(name: str, key: str) -> DataFrame:
        return current_features(spark, os.path.join(output_dir, "histories", name), key)

    return [bureau.credit_features(log("bureau"), latest("bureau_balance", "SK_ID_BUREAU")),
            balances.pos_features(log("pos_cash_balance"), null_nonfinite=False),
            balances.card_features(log("credit_card_balance"), null_nonfinite=False),
            previous.previous_application_features(log("previous_application"), null_nonfinite=False),
            latest("installments_payments", KEY)]


def _versions(spark: SparkSession, output_dir: str) -> int:
    """Number of finished versions."""
    path = os.path.join(output_dir, "versions")
    return spark.read.parquet(path).agg(F.max("version")).first()[0] if is_dir(spark, path) else 0


def write_version(spark: SparkSession, applicants: DataFrame, output_dir: str) -> str:
    """Write the feature table, with the plan behind it, as a new version; returns its folder."""
    version = _versions(spark, output_dir) + 1
    folder = os.path.join(output_dir, f"version-{version}")
    table, plan = wide.fit_features({"application": applicants}, rollups(spark, output_dir))
    table.write.mode("overwrite").parquet(os.path.join(folder, "features"))
    plan.save(os.path.join(folder, "plan"))
    # Only now do readers see it.
    spark.createDataFrame([(version,)], "version int").write.mode("append").parquet(os.path.join(output_dir, "versions"))
    return folder


def latest_version(spark: SparkSession, output_dir: str) -> str:
    """Folder of the latest finished version: ``features``, and their ``plan`` with the unscaled history."""
    return os.path.join(output_dir, f"version-{_versions(spark, output_dir)}")


def stream_feature_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         sources: dict[str, str] | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the histories as streams, keep the feature table written, and
    return how much of each history every applicant has, before rescaling.

    ``sources`` names a folder of Parquet files for each history; by default the
    tables of ``tables_dir`` are streamed. Call it again with the same
    ``output_dir`` to take in new files.
    """
    out = output_dir or scratch_path(spark, "stream-features")
    take_in(spark, sources or {name: table_path(tables_dir, name) for name in HISTORIES}, out, max_files_per_trigger)
    applicants = read_table(spark, tables_dir, "application")
    folder = write_version(spark, applicants, out)
    history = spark.read.parquet(os.path.join(folder, "plan", "history")).select(KEY, *[qcol(c) for c in PROGRESS])
    return clean_applicants(applicants).select(KEY, LABEL).join(history, KEY, "left")


STREAM_FEATURE_TABLE_SQL = """
WITH s AS (SELECT SK_ID_BUREAU, count(*) AS n, count(*) FILTER (WHERE STATUS = '3') + 2 * count(*) FILTER (WHERE STATUS = '4')
                  + 3 * count(*) FILTER (WHERE STATUS = '5') AS late FROM bureau_balance GROUP BY ALL),
b AS (SELECT SK_ID_CURR, count(*) AS c, CAST(coalesce(sum(n), 0) AS BIGINT) AS n, CAST(coalesce(sum(late), 0) AS BIGINT) AS late
      FROM bureau LEFT JOIN s USING (SK_ID_BUREAU) GROUP BY ALL),
p AS (SELECT SK_ID_CURR, count(DISTINCT SK_ID_PREV) AS n FROM previous_application GROUP BY ALL),
o AS (SELECT SK_ID_CURR, count(*) AS n, max(SK_DPD) AS dpd FROM pos_cash_balance GROUP BY ALL),
c AS (SELECT SK_ID_CURR, count(*) AS n, max(AMT_BALANCE) AS top FROM credit_card_balance GROUP BY ALL),
i AS (SELECT SK_ID_CURR, count(*) AS n, max(greatest(coalesce(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT, 0), 0)) AS dpd
      FROM installments_payments GROUP BY ALL)
SELECT a.SK_ID_CURR, TARGET, b.c AS BB_SK_ID_CURR_COUNT, b.n AS BB_MONTHS_BALANCE_COUNT_SUM, b.late AS BB_NEW_CRITICAL_STATUS_SUM,
       p.n AS PREV_SK_ID_PREV_NUNIQUE, o.n AS POS_COUNT, o.dpd AS POS_SK_DPD_MAX, c.n AS CC_COUNT, c.top AS CC_BAL_AMT_BALANCE_MAX,
       i.n AS NEW_INSTAL_COUNT, i.dpd AS NEW_INSTAL_NEW_DPD_MAX
FROM application a LEFT JOIN b USING (SK_ID_CURR) LEFT JOIN p USING (SK_ID_CURR) LEFT JOIN o USING (SK_ID_CURR)
LEFT JOIN c USING (SK_ID_CURR) LEFT JOIN i USING (SK_ID_CURR)
WHERE a.CODE_GENDER IS DISTINCT FROM 'XNA'
"""
