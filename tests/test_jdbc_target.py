"""The JDBC target's steps, with the database replaced by Parquet folders and a statement log.

No database can run here, so the double records the SQL it would execute
and keeps tables as Parquet; the Spark side (resolving, counting, staging)
runs for real.
"""

import os

import pytest

from sheetflow.operators.checks import ColumnDef, TableDefinition
from sheetflow.sinks.jdbc import JdbcTarget

KV = TableDefinition("kv", (ColumnDef("k", "string", False), ColumnDef("v")), ("k",))


class RecordingTarget(JdbcTarget):
    def __init__(self, spark, folder):
        super().__init__(spark, "jdbc:postgresql://unused/db", {})
        self.folder, self.transactions = folder, []

    def execute(self, statements):
        self.transactions.append(list(statements))

    def _write(self, df, table, mode, batch_size, truncate=False):
        df.write.mode("overwrite" if truncate else mode).parquet(os.path.join(self.folder, table))

    def _read(self, source, predicates=None):
        name = source.split("FROM ")[-1].split(")")[0].strip('"') if "FROM" in source else source.strip('"')
        path = os.path.join(self.folder, name)
        df = self.spark.read.parquet(path)
        return df.select(*[c.strip('"') for c in source.split("SELECT ")[1].split(" FROM")[0].split(", ")]) \
            if "SELECT" in source else df


def test_sync_counts_stages_and_commits_once(spark, work):
    target = RecordingTarget(spark, work)
    spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "c")], "k string, v string").write.parquet(
        os.path.join(work, "kv"))
    source = spark.createDataFrame([("1", "a"), ("2", None), ("5", "x"), ("5", "y")], "k string, v string")
    counts = target.sync([(KV, source)])
    assert counts == {"kv": {"deleted": 1, "upserted": 4}}
    ddl, apply, cleanup = target.transactions
    assert ddl[0].startswith('CREATE TABLE IF NOT EXISTS "kv"')
    assert apply[0].startswith('DELETE FROM "kv"') and apply[1].startswith('INSERT INTO "kv"')
    assert cleanup[0].startswith("DROP TABLE IF EXISTS")
    staged = [d for d in os.listdir(work) if d.startswith("_stage_kv_")]
    assert spark.read.parquet(os.path.join(work, staged[0])).count() == 3  # one row per key


def test_sync_refuses_before_touching_the_database(spark, work):
    target = RecordingTarget(spark, work)
    spark.createDataFrame([("1", "a")], "k string, v string").write.parquet(os.path.join(work, "kv"))
    bad = spark.createDataFrame([(None, "z")], "k string, v string")
    with pytest.raises(ValueError):
        target.sync([(KV, bad)])
    assert all(not s.startswith(("DELETE", "INSERT")) for t in target.transactions for s in t)


def test_overwrite_creates_then_truncates(spark, work):
    target = RecordingTarget(spark, work)
    target.overwrite([(KV, spark.createDataFrame([("1", "a")], "k string, v string"))], keys_checked=True)
    assert target.transactions[0][0].startswith('CREATE TABLE IF NOT EXISTS "kv"')
    assert target.read("kv").count() == 1
