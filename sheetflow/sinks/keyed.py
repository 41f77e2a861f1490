"""Keyed tables kept as a versioned Parquet dataset, with the same operations as a database.

``ParquetTarget`` gives the database paths a target that needs no server:
table definitions (columns, types, primary key) live in the dataset's
commit records, rows are replaced or synced as new data folders, and every
change of one call - whatever the number of tables - is one commit.
Primary keys are checked before writing, since Parquet cannot enforce them.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from sheetflow.operators import sync as ops
from sheetflow.operators.checks import ColumnDef, TableDefinition, key_violations
from sheetflow.sinks.dataset import DatasetStore


def _to_json(d: TableDefinition) -> dict:
    return {"columns": [[c.name, c.type, c.nullable] for c in d.columns], "primary_key": list(d.primary_key)}


def _from_json(name: str, j: dict) -> TableDefinition:
    return TableDefinition(name, tuple(ColumnDef(n, t, nl) for n, t, nl in j["columns"]), tuple(j["primary_key"]))


class ParquetTarget:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.store = DatasetStore(spark, location)

    def definitions(self) -> dict[str, TableDefinition]:
        note = self.store.manifest().get("note", {})
        return {n: _from_json(n, j) for n, j in note.get("definitions", {}).items()}

    def _empty(self, d: TableDefinition) -> DataFrame:
        # With the limit, Spark knows that there are no rows, and drops joins with them from its plans.
        return self.spark.createDataFrame([], d.spark_schema()).limit(0)

    def create_tables(self, definitions: list[TableDefinition]) -> None:
        """Declare the missing tables, as one commit, before any of their rows are written.

        A declared table has its definition (columns, types, key) in the
        commit record and reads as empty until its first rows are committed.
        """
        known = self.definitions()
        missing = [d for d in definitions if d.name not in known]
        if not missing:
            return
        defs = {n: _to_json(d) for n, d in known.items()}
        defs.update({d.name: _to_json(d) for d in missing})
        self.store.commit({}, note={"definitions": defs})

    def adopt(self, definition: TableDefinition, path: str) -> None:
        """Take existing Parquet data as the current content of a table (no copy)."""
        defs = {n: _to_json(d) for n, d in self.definitions().items()}
        defs[definition.name] = _to_json(definition)
        self.store.commit({definition.name: path}, note={"definitions": defs})

    def read(self, table: str) -> DataFrame:
        if not self.store.has_table(table):
            definitions = self.definitions()
            if table in definitions:
                return self._empty(definitions[table])
        return self.store.read(table)

    def _check_keys(self, d: TableDefinition, df: DataFrame) -> None:
        if d.primary_key and key_violations(df, list(d.primary_key)).limit(1).count():
            raise ValueError(f"{d.name}: primary key {d.primary_key} is NULL or repeated; nothing was written")

    def overwrite(self, tables: list[tuple[TableDefinition, DataFrame]], keys_checked: bool = False,
                  beside: dict[str, DataFrame] | None = None) -> None:
        """Replace the rows of every named table in full, as one commit with the tables ``beside`` them.

        Keys are checked first (one aggregate per table) unless the caller
        already guarantees them, e.g. by withholding repeated keys.
        """
        self.create_tables([d for d, _ in tables])
        if not keys_checked:
            for d, df in tables:
                self._check_keys(d, df)
        written = {name: self.store.write_table(name, df) for name, df in (beside or {}).items()}
        written |= {d.name: self.store.write_table(d.name, df.select(*d.names)) for d, df in tables}
        self.store.commit(written, note={"definitions": {n: _to_json(x) for n, x in self.definitions().items()}})

    def sync(self, tables: list[tuple[TableDefinition, DataFrame]], allow_delete_all: bool = False,
             unique: set[str] = frozenset(), beside: dict[str, DataFrame] | None = None) -> dict:
        """Delete vanished keys and upsert every source row, for all tables in one commit.

        The tables ``beside`` them are replaced in the same commit.

        Returns ``{table: {'deleted', 'upserted'}}``. Raises before anything
        is committed (all targets unchanged) on a NULL key or an empty source.
        Tables named in ``unique`` are known to hold one source row per key.
        """
        self.create_tables([d for d, _ in tables])
        counts, written = {}, {name: self.store.write_table(name, df) for name, df in (beside or {}).items()}
        for d, source in tables:
            target = self.read(d.name)
            new_table, counts[d.name] = ops.sync(
                target, source, list(d.primary_key), d.names, allow_delete_all=allow_delete_all,
                source_unique=d.name in unique,
            )
            written[d.name] = self.store.write_table(d.name, new_table)
        defs = {n: _to_json(x) for n, x in self.definitions().items()}
        self.store.commit(written, note={"definitions": defs, "counts": json.loads(json.dumps(counts))})
        return counts
