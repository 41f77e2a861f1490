"""Stage workbook files continuously as they land, each exactly once.

The listing is read as a stream; each micro-batch decodes its files, stages
every valid one as CSV (each upload on its own) and quarantines the rest,
then commits the batch's report and quarantine as one version of the
ingest log. A batch that was committed before a restart is skipped, so no
file is staged twice and none is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.operators.profile import union_all
from sheetflow.plans.workbooks import stage_batch
from sheetflow.session import new_work_dir
from sheetflow.sinks.dataset import DatasetStore
from sheetflow.streaming.common import stream_table


def ingest_batch(spark: SparkSession, log: DatasetStore, staging: str, batch: DataFrame, batch_id: int) -> None:
    if log.manifest().get("note", {}).get("batch_id", -1) >= batch_id:
        return
    report, quarantine, _ = stage_batch(spark, batch, staging, mode="every")
    log.commit(
        {
            f"staged/{batch_id:09d}": log.write_table("staged", report),
            f"quarantine/{batch_id:09d}": log.write_table("quarantine", quarantine),
        },
        note={"batch_id": batch_id},
    )


def read_log(log: DatasetStore, kind: str) -> DataFrame:
    parts = [log.read(t) for t in sorted(log.tables()) if t.startswith(kind + "/")]
    return union_all(parts) if parts else None


def workbook_stream_ingest(spark: SparkSession, folder: str, location: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stage every arriving workbook exactly once; return one row per staged file."""
    base = location or new_work_dir(spark, "workbook_stream_ingest")
    log = DatasetStore(spark, f"{base}/log")
    files = stream_table(spark, folder, "workbook_files", max_files_per_trigger)
    q = (
        files.writeStream.foreachBatch(lambda df, bid: ingest_batch(spark, log, f"{base}/staging", df, bid))
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    staged = read_log(log, "staged")
    if staged is None:
        return spark.createDataFrame([], "file_id bigint, path string, export_kind string, staged_rows bigint")
    return staged.select("file_id", "path", "export_kind", F.col("staged_rows").cast("bigint"))
