"""JDBC targets: declared tables with primary keys, full replacement and keyed sync.

Spark's JDBC writer has no upsert and commits per partition, so a keyed sync
is done in two steps: Spark computes the change set and writes the resolved
source rows to staging tables in parallel; then one driver-side transaction
applies every table's delete and upsert with set-based statements and
commits once (or rolls back, leaving every target as it was).

Statements are written for PostgreSQL. Identifiers are quoted and escaped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sheetflow.operators.checks import TableDefinition

_PG_TYPES = {"string": "TEXT", "int": "INTEGER", "bigint": "BIGINT"}


def quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def sql_type(t: str) -> str:
    t = t.lower()
    if t.startswith("decimal"):
        return "NUMERIC" + t[len("decimal"):].replace(",", ", ")
    return _PG_TYPES.get(t, t.upper())


def create_table_sql(definition: TableDefinition, if_not_exists: bool = True) -> str:
    cols = [
        f"{quote(c.name)} {sql_type(c.type)}{'' if c.nullable else ' NOT NULL'}" for c in definition.columns
    ]
    if definition.primary_key:
        cols.append(f"PRIMARY KEY ({', '.join(quote(k) for k in definition.primary_key)})")
    guard = "IF NOT EXISTS " if if_not_exists else ""
    return f"CREATE TABLE {guard}{quote(definition.name)} ({', '.join(cols)})"


def delete_stale_sql(definition: TableDefinition, staging: str) -> str:
    keys = definition.primary_key
    match = " AND ".join(f"s.{quote(k)} = t.{quote(k)}" for k in keys)
    return f"DELETE FROM {quote(definition.name)} t WHERE NOT EXISTS (SELECT 1 FROM {quote(staging)} s WHERE {match})"


def upsert_sql(definition: TableDefinition, staging: str) -> str:
    keys = definition.primary_key
    names = ", ".join(quote(c) for c in definition.names)
    casts = ", ".join(f"CAST({quote(c.name)} AS {sql_type(c.type)})" for c in definition.columns)
    updates = [c for c in definition.names if c not in keys]
    conflict = f"ON CONFLICT ({', '.join(quote(k) for k in keys)}) "
    conflict += (
        "DO UPDATE SET " + ", ".join(f"{quote(c)} = EXCLUDED.{quote(c)}" for c in updates) if updates else "DO NOTHING"
    )
    return f"INSERT INTO {quote(definition.name)} ({names}) SELECT {casts} FROM {quote(staging)} {conflict}"


def hash_predicates(column: str, partitions: int) -> list[str]:
    """One WHERE clause per partition, splitting rows of any key type by a hash of its text.

    Spark's numeric range split needs a numeric or date key; text keys are
    split with PostgreSQL's ``hashtext`` instead, so every partition gets a
    similar share however the key values are distributed.
    """
    col = f"hashtext(CAST({quote(column)} AS TEXT))"
    return [f"mod(abs({col}::bigint), {partitions}) = {i}" for i in range(partitions)]


class JdbcTarget:
    """A database reached through JDBC (PostgreSQL statements)."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str], write_connections: int = 32):
        """``write_connections`` caps concurrent writer connections (Spark coalesces to it)."""
        self.spark, self.url, self.properties = spark, url, dict(properties)
        self.write_connections = write_connections

    def _connection(self):
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def execute(self, statements: list[str]) -> None:
        """Run ``statements`` in one transaction; roll back and raise on any error."""
        conn = self._connection()
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            for s in statements:
                stmt.execute(s)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    def create_tables(self, definitions: list[TableDefinition]) -> None:
        """Create missing tables with their keys, committed before any rows are written."""
        self.execute([create_table_sql(d) for d in definitions])

    def overwrite(self, tables: list[tuple[TableDefinition, DataFrame]], keys_checked: bool = False,
                  batch_size: int = 10_000) -> None:
        """Replace every row of each table, keeping the table, its definition and its key.

        Tables are created first (DDL committed before any row is written),
        then truncated and refilled in batches; the database's primary key
        rejects repeated keys, so callers withhold them beforehand.
        """
        self.create_tables([d for d, _ in tables])
        for definition, df in tables:
            self._write(df.select(*definition.names), definition.name, "overwrite", batch_size, truncate=True)

    def _write(self, df: DataFrame, table: str, mode: str, batch_size: int, truncate: bool = False) -> None:
        writer = (
            df.write.mode(mode).option("batchsize", str(batch_size))
            .option("numPartitions", str(self.write_connections))
        )
        if truncate:
            writer = writer.option("truncate", "true")
        writer.jdbc(self.url, quote(table), properties=self.properties)

    def _read(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        if predicates:
            return self.spark.read.jdbc(self.url, source, predicates=predicates, properties=self.properties)
        return self.spark.read.jdbc(self.url, source, properties=self.properties)

    def read(self, table: str, partitions: int = 1, key: str | None = None) -> DataFrame:
        """Read a table; with ``partitions > 1`` it is split on ``key`` by hash, one connection each."""
        preds = hash_predicates(key, partitions) if partitions > 1 and key is not None else None
        return self._read(quote(table), preds)

    def read_keys(self, table: str, keys: list[str], partitions: int = 1) -> DataFrame:
        """The primary keys of ``table`` (only the key columns travel), read in parallel by hash."""
        cols = ", ".join(quote(k) for k in keys)
        preds = hash_predicates(keys[0], partitions) if partitions > 1 else None
        return self._read(f"(SELECT {cols} FROM {quote(table)}) AS k", preds)

    def sync(self, tables: list[tuple[TableDefinition, DataFrame]], allow_delete_all: bool = False,
             unique: set[str] = frozenset(), batch_size: int = 10_000, read_partitions: int = 16) -> dict:
        """Mirror each source into its table: delete vanished keys, upsert every row; one transaction.

        Spark resolves each source to one row per key, counts the keys the
        target will lose (an anti join against the target's keys, read in
        parallel) and writes the resolved rows to staging tables; then one
        transaction creates missing tables, deletes and upserts for every
        table, and commits once. Returns ``{table: {'deleted', 'upserted'}}``.
        """
        from pyspark.sql import functions as F

        from sheetflow.operators import sync as ops

        self.create_tables([d for d, _ in tables])
        run = uuid.uuid4().hex[:8]
        statements, staging, counts = [], [], {}
        try:
            for definition, source in tables:
                keys = list(definition.primary_key)
                null_key = F.lit(False)
                for k in keys:
                    null_key = null_key | F.col(k).isNull()
                checked = source.agg(F.count(F.lit(1)).alias("rows"), F.count_if(null_key).alias("nulls")).first()
                if checked["rows"] == 0 and not allow_delete_all:
                    raise ValueError(f"{definition.name}: empty source would delete every row")
                if checked["nulls"]:
                    raise ValueError(f"{definition.name}: source has a NULL key; nothing was applied")
                resolved = source.select(*definition.names)
                if definition.name not in unique:
                    resolved = ops.resolve_source(resolved, keys)
                target_keys = self.read_keys(definition.name, keys, read_partitions)
                counts[definition.name] = {
                    "deleted": ops.stale_keys(target_keys, resolved, keys).count(),
                    "upserted": checked["rows"],
                }
                stage = f"_stage_{definition.name}_{run}"
                staging.append(stage)
                self._write(resolved, stage, "errorifexists", batch_size)
                statements += [delete_stale_sql(definition, stage), upsert_sql(definition, stage)]
            self.execute(statements)
        finally:
            if staging:
                self.execute([f"DROP TABLE IF EXISTS {quote(s)}" for s in staging])
        return counts
