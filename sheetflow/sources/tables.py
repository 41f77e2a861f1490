"""Read the keys of a published table, tolerating a table that does not exist yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetflow.session import HadoopFS


def read_keys(spark: SparkSession, path: str, keys: list[str], key_schema: str) -> DataFrame:
    """The key columns of the Parquet table at ``path`` (only those columns are read).

    A missing table gives an empty frame with ``key_schema``, so the first
    sync into a new target sees no existing keys instead of failing.
    """
    if not HadoopFS(spark, path).exists(path):
        return spark.createDataFrame([], key_schema)
    return spark.read.parquet(path).select(*keys)
