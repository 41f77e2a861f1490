"""A dataset of several Parquet tables published together, one version at a time.

Layout under the dataset location::

    data/<table>/<write-id>/part-*.parquet   table data, written by Spark tasks
    data/<table>/<write-id>/_bucket=<b>/     or hash buckets of a keyed table
    _versions/<version>.json                 commit record: table -> data folder(s)

A version becomes visible only when its commit record exists, and the record
is written last, after every table of the version is complete. Readers take
the greatest committed version, so a run that stops part way leaves nothing
visible and the earlier version stays in effect. A commit may point at data
of earlier versions, so tables that did not change are never copied, and
several tables change together or not at all.

Superseded data folders are left in place for a retention job; the store
never deletes data it did not write in the same run.
"""

from __future__ import annotations

import json
import re
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.session import HadoopFS


def bucket_of(keys: list[str], buckets: int) -> Column:
    """The hash bucket of a key; the same in every run."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


class DatasetStore:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.fs = HadoopFS(spark, self.location)

    # -- versions -------------------------------------------------------------------------

    def versions(self) -> list[str]:
        names = self.fs.list_names(f"{self.location}/_versions")
        return [n[: -len(".json")] for n in names if n.endswith(".json")]

    def current_version(self) -> str | None:
        """The greatest committed version.

        Starts from the hint the last commit left and probes forward, so the
        cost does not grow with the number of commits (a long-running stream
        commits once per micro-batch); without a hint, the records are listed.
        """
        hint_path = f"{self.location}/_versions/_latest"
        try:
            n = int(self.fs.read_text(hint_path).strip()) if self.fs.exists(hint_path) else 0
        except Exception:  # an unreadable hint is treated as no hint
            n = 0
        if n and self.fs.exists(f"{self.location}/_versions/{n:012d}.json"):
            while self.fs.exists(f"{self.location}/_versions/{n + 1:012d}.json"):
                n += 1
            if self._record(f"{n:012d}"):
                return f"{n:012d}"
        return next((v for v in reversed(self.versions()) if self._record(v)), None)

    def _record(self, version: str) -> dict | None:
        """A version's commit record; None if it is half-written, which counts as not committed."""
        try:
            record = json.loads(self.fs.read_text(f"{self.location}/_versions/{version}.json"))
        except ValueError:
            return None
        return record if isinstance(record, dict) and isinstance(record.get("tables"), dict) else None

    def has_complete_version(self, tables: tuple[str, ...] = ()) -> bool:
        """Whether the current version holds all of ``tables``."""
        version = self.current_version()
        return version is not None and set(tables) <= set(self.tables(version))

    def _after(self, version: str) -> list[str]:
        """Numbers directly after ``version`` that a half-written record holds."""
        taken = []
        while self.fs.exists(f"{self.location}/_versions/{int(version) + 1:012d}.json"):
            version = f"{int(version) + 1:012d}"
            taken.append(version)
        return taken

    def manifest(self, version: str | None = None) -> dict:
        version = version or self.current_version()
        if version is None:
            return {"tables": {}}
        return json.loads(self.fs.read_text(f"{self.location}/_versions/{version}.json"))

    def tables(self, version: str | None = None) -> dict[str, str]:
        return dict(self.manifest(version)["tables"])

    def has_table(self, table: str) -> bool:
        return table in self.tables()

    def read(self, table: str, version: str | None = None, buckets: list[int] | None = None) -> DataFrame:
        """A table of a version (the current one by default).

        For a bucketed table, ``buckets`` limits the read to those buckets.
        """
        tables = self.tables(version)
        if table not in tables:
            raise KeyError(f"{table} is not in the current version of {self.location}")
        return self.read_written(tables[table], buckets)

    def read_written(self, entry: str | dict, buckets: list[int] | None = None) -> DataFrame:
        """The data of a table's entry, which need not be committed yet."""
        if isinstance(entry, str):
            return self.spark.read.parquet(self._abs(entry))
        parts = entry["parts"]
        chosen = [parts[str(b)] for b in (buckets if buckets is not None else sorted(map(int, parts)))
                  if str(b) in parts]
        if not chosen:
            return self.spark.createDataFrame([], entry["schema"])
        return self.spark.read.parquet(*[self._abs(p) for p in chosen])

    def bucketing(self, table: str) -> tuple[list[str], int] | None:
        """``(key columns, bucket count)`` of a bucketed table, else None."""
        entry = self.tables().get(table)
        return (entry["keys"], entry["buckets"]) if isinstance(entry, dict) else None

    def write_buckets(self, table: str, df: DataFrame, keys: list[str], buckets: int, full: bool = False) -> dict:
        """Write ``df`` hash-bucketed on ``keys``; returns the entry to pass to :meth:`commit`.

        Rows go to bucket ``pmod(xxhash64(keys), buckets)``, one folder per
        bucket present in ``df``. Committing the entry replaces exactly those
        buckets of the table and keeps the others, so a change that touches
        few keys rewrites few buckets; with ``full`` the entry replaces the
        whole table.
        """
        rel = f"data/{table}/{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"
        tagged = df.withColumn("_bucket", bucket_of(keys, buckets))
        tagged.repartition("_bucket").write.mode("errorifexists").partitionBy("_bucket").parquet(
            f"{self.location}/{rel}"
        )
        present = [int(n.split("=", 1)[1]) for n in self.fs.list_names(f"{self.location}/{rel}")
                   if n.startswith("_bucket=")]
        return {
            "keys": list(keys), "buckets": buckets, "schema": df.schema.simpleString(), "full": full,
            "parts": {str(b): f"{rel}/_bucket={b}" for b in present},
        }

    def _abs(self, path: str) -> str:
        return path if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", path) or path.startswith("/") else f"{self.location}/{path}"

    # -- writes ---------------------------------------------------------------------------

    def write_table(self, table: str, df: DataFrame, sort_by: list | None = None, partition_by: list[str] = ()) -> str:
        """Write one table's data (not yet visible); returns its folder for :meth:`commit`."""
        rel = f"data/{table}/{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"
        out = df.orderBy(*sort_by) if sort_by else df
        out.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{self.location}/{rel}")
        return rel

    def commit(self, tables: dict[str, str], keep: bool = True, note: dict | None = None) -> str:
        """Make a new version visible: ``tables`` (name -> folder) over the current ones.

        With ``keep`` the tables of the current version that are not named
        stay in the new version; otherwise only ``tables`` remain.
        """
        parent = self.current_version()
        current = self.tables(parent) if keep else {}
        for name, entry in tables.items():
            before = current.get(name)
            if (isinstance(entry, dict) and not entry.get("full") and isinstance(before, dict)
                    and before["buckets"] == entry["buckets"]):
                merged = dict(entry)
                merged["parts"] = {**before["parts"], **entry["parts"]}
                entry = merged
            current[name] = entry
        notes = dict(self.manifest(parent).get("note", {})) if keep and parent else {}
        notes.update(note or {})
        # Versions are numbered; creating the record fails if another writer
        # took the number first, so a commit never silently replaces another.
        last = max([parent, *self.versions()] if parent is None else [parent, *self._after(parent)], key=lambda v: v or "")
        version = f"{int(last) + 1 if last else 1:012d}"
        record = {"tables": current, "parent": parent, "note": notes}
        self.fs.mkdirs(f"{self.location}/_versions")
        self.fs.publish_text(f"{self.location}/_versions/{version}.json", json.dumps(record, sort_keys=True))
        # A hint only: readers probe past it, so a stale or lost hint is harmless.
        self.fs.write_text(f"{self.location}/_versions/_latest", str(int(version)), overwrite=True)
        return version

    def adopt(self, tables: dict[str, str]) -> str:
        """Start a dataset from existing Parquet data (absolute paths), without copying it."""
        return self.commit(tables)

    def publish(
        self,
        tables: dict[str, DataFrame],
        sort_by: dict[str, list] | None = None,
        keep: bool = False,
        note: dict | None = None,
    ) -> str:
        """Write every table, then commit them as one version."""
        sort_by = sort_by or {}
        written = {name: self.write_table(name, df, sort_by.get(name)) for name, df in tables.items()}
        return self.commit(written, keep=keep, note=note)
