"""Decisions about which workbooks to stage, made from the listing and the manifest only.

These jobs read ``path``, ``modified_ts``, ``size_bytes`` and ``file_id`` of
the workbook listing and never touch the ``content`` column, so the Parquet
scan skips the workbook bytes entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.sources.exports import read_table

LISTING = ["file_id", "path", "modified_ts", "size_bytes"]


def listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "workbook_files").select(*LISTING)


def _latest(files: DataFrame) -> DataFrame:
    """The current file of every path: greatest ``modified_ts``, then greatest ``file_id``."""
    picked = files.groupBy("path").agg(
        F.max_by(F.struct("file_id", "modified_ts", "size_bytes"), F.struct("modified_ts", "file_id")).alias("f")
    )
    return picked.select("path", "f.file_id", "f.modified_ts", "f.size_bytes")


def latest_workbook_per_path(spark: SparkSession, folder: str) -> DataFrame:
    """The current file for every workbook path, when an export was uploaded again."""
    return _latest(listing(spark, folder))


LATEST_WORKBOOK_PER_PATH_SQL = r"""
SELECT path, file_id, modified_ts, size_bytes FROM (
  SELECT path, file_id, modified_ts, size_bytes,
         row_number() OVER (PARTITION BY path ORDER BY modified_ts DESC, file_id DESC) AS rn
  FROM workbook_files)
WHERE rn = 1
"""


def skip_existing_actions(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """``path, action``: ``skip`` when the manifest names the path at all, else ``stage``."""
    staged = manifest.select(F.col("source_path").alias("path")).distinct().withColumn("_staged", F.lit(True))
    paths = files.select("path").distinct()
    return paths.join(staged, "path", "left").select(
        "path", F.when(F.col("_staged"), F.lit("skip")).otherwise(F.lit("stage")).alias("action")
    )


def stage_skip_existing(spark: SparkSession, folder: str) -> DataFrame:
    """Restart in existence mode: skip every path that already has a staged file."""
    return skip_existing_actions(listing(spark, folder), read_table(spark, folder, "staged_files"))


STAGE_SKIP_EXISTING_SQL = r"""
SELECT path, CASE WHEN EXISTS (SELECT 1 FROM staged_files s WHERE s.source_path = w.path)
                  THEN 'skip' ELSE 'stage' END AS action
FROM (SELECT DISTINCT path FROM workbook_files) w
"""


def changed_only_actions(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """``path, file_id, action`` on each path's latest file: ``skip`` only if size and time still match."""
    latest = _latest(files)
    staged = manifest.select(
        F.col("source_path").alias("path"), F.col("source_size").alias("_size"),
        F.col("source_modified_ts").alias("_ts"), F.lit(True).alias("_same"),
    )
    same = latest.join(
        staged,
        (latest["path"] == staged["path"]) & (latest["size_bytes"] == staged["_size"])
        & (latest["modified_ts"] == staged["_ts"]),
        "left_semi",
    ).select("path", F.lit(True).alias("_skip"))
    return latest.join(same, "path", "left").select(
        "path", "file_id", F.when(F.col("_skip"), F.lit("skip")).otherwise(F.lit("stage")).alias("action")
    )


def stage_changed_only(spark: SparkSession, folder: str) -> DataFrame:
    """Restart in change mode: also restage workbooks edited or uploaded again since staging."""
    return changed_only_actions(listing(spark, folder), read_table(spark, folder, "staged_files"))


STAGE_CHANGED_ONLY_SQL = r"""
WITH latest AS (
  SELECT path, file_id, modified_ts, size_bytes FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_ts DESC, file_id DESC) AS rn
    FROM workbook_files) WHERE rn = 1)
SELECT path, file_id,
       CASE WHEN EXISTS (SELECT 1 FROM staged_files s WHERE s.source_path = l.path
                           AND s.source_size = l.size_bytes AND s.source_modified_ts = l.modified_ts)
            THEN 'skip' ELSE 'stage' END AS action
FROM latest l
"""


def stale_staged_files(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest rows whose source workbook is no longer listed."""
    manifest = read_table(spark, folder, "staged_files")
    paths = listing(spark, folder).select(F.col("path").alias("source_path")).distinct()
    return manifest.join(paths, "source_path", "left_anti").select("source_path", "staged_path", "staged_ts")


STALE_STAGED_FILES_SQL = r"""
SELECT source_path, staged_path, staged_ts FROM staged_files s
WHERE NOT EXISTS (SELECT 1 FROM workbook_files w WHERE w.path = s.source_path)
"""
