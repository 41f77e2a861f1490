"""What a retention job may remove from published extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.sources.exports import read_table

TABLES = ("orders", "customers", "products")


def removable(commits: DataFrame, folders: DataFrame) -> DataFrame:
    """``kind, path, dataset`` of superseded versions and of folders that no remaining version names.

    A version is superseded once its dataset has a later complete one, which names a folder for each
    of TABLES. A folder younger than every complete version may belong to a running publish and stays.
    """
    placed = F.transform(F.filter("tables", lambda t: t["folder"].isNotNull()), lambda t: t["table_name"])
    complete = F.size(F.array_intersect(placed, F.array(*map(F.lit, TABLES)))) == len(TABLES)
    current = commits.where(complete).groupBy("dataset").agg(
        F.max("version").alias("current"), F.max("committed_ts").alias("latest_ts"))
    versions = commits.join(current, "dataset", "left")
    superseded = F.coalesce(F.col("version") < F.col("current"), F.lit(False))
    named = versions.where(~superseded).select(F.explode("tables.folder").alias("folder"))
    unnamed = folders.join(current, "dataset").where("created_ts < latest_ts").join(named, "folder", "left_anti")
    return versions.where(superseded).select(F.lit("version").alias("kind"), F.col("record_path").alias("path"), "dataset").unionByName(
        unnamed.select(F.lit("folder").alias("kind"), F.col("folder").alias("path"), "dataset"))


def extract_version_retention(spark: SparkSession, folder: str) -> DataFrame:
    """The versions and folders of all published extracts that can go."""
    return removable(read_table(spark, folder, "extract_commits"), read_table(spark, folder, "extract_folders"))


EXTRACT_VERSION_RETENTION_SQL = r"""
WITH complete AS (
  SELECT * FROM extract_commits c
  WHERE (SELECT count(DISTINCT t.table_name) FROM (SELECT unnest(c.tables) AS t)
         WHERE t.folder IS NOT NULL AND t.table_name IN ('orders', 'customers', 'products')) = 3),
old AS (SELECT * FROM extract_commits c
        WHERE EXISTS (SELECT 1 FROM complete n WHERE n.dataset = c.dataset AND n.version > c.version)),
named AS (SELECT unnest(tables).folder AS folder FROM extract_commits
          WHERE record_path NOT IN (SELECT record_path FROM old))
SELECT 'version' AS kind, record_path AS path, dataset FROM old
UNION ALL
SELECT 'folder', folder, dataset FROM extract_folders f
WHERE NOT EXISTS (SELECT 1 FROM named n WHERE n.folder = f.folder)
  AND EXISTS (SELECT 1 FROM complete c WHERE c.dataset = f.dataset AND c.committed_ts > f.created_ts)
"""
