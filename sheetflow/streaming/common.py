"""Stream sources and settings shared by the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sheetflow.session import HadoopFS
from sheetflow.sources.exports import table_path

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DEFAULT = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Prefer the RocksDB state store unless the session already chose a provider."""
    if spark.conf.get(_PROVIDER, _DEFAULT) == _DEFAULT:
        spark.conf.set(_PROVIDER, _ROCKSDB)


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of ``folder`` read as a stream of arriving Parquet files.

    A table stored as a folder streams its files as they land; a table
    stored as one file streams that file. The schema is taken from the
    data once, so the stream never infers it per batch.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if HadoopFS(spark, path).is_file(path):
        parent, base = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", base).parquet(parent)
    return reader.parquet(path)


def run_available(query_builder, checkpoint: str, path: str, fmt: str = "parquet"):
    """Start a query that processes everything available, then stops; wait for it."""
    q = (
        query_builder.writeStream.format(fmt)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(path)
    )
    q.awaitTermination()
    return q
