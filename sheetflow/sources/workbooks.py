"""Read many XLSX workbooks in parallel: one task decodes one file, Spark spreads the files.

Input is a listing with ``file_id``, ``path`` and ``content`` (binary): the
``workbook_files`` table, or :func:`list_workbooks` over a landing folder
(Spark's ``binaryFile`` source). Decoding runs in ``mapInArrow`` on the
executors; the output is one record per file (its status and first row)
plus one record per sheet row, so a single decode pass feeds the scan, the
type inference, the quarantine and the staging jobs.

Arrow batches are bounded by bytes, so very large workbooks do not pile up
in one batch (see :func:`decode_workbooks`).
"""

from __future__ import annotations

import functools
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.session import HadoopFS
from sheetflow.sources import xlsx

# Executors need no installed copy of the decoder: its functions travel by value.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECODED_SCHEMA = (
    "file_id bigint, path string, readable boolean, sheet_name string, export_kind string, "
    "row_number int, is_header boolean, cells array<string>, kinds array<string>"
)

_ARROW_SCHEMA = pa.schema([
    ("file_id", pa.int64()), ("path", pa.string()), ("readable", pa.bool_()), ("sheet_name", pa.string()),
    ("export_kind", pa.string()), ("row_number", pa.int32()), ("is_header", pa.bool_()), ("cells", pa.list_(pa.string())), ("kinds", pa.list_(pa.string())),
])

_FLUSH_ROWS = 8192


def _decode(batches, expected=None):
    """mapInArrow body: workbook bytes in, status and row records out.

    ``expected`` maps sheet names to their exact header rows; a workbook
    whose first sheet has such a name and header gets that name as
    ``export_kind`` on every record, so later steps select an export's rows
    with a column filter instead of a join.
    """
    out = []
    for batch in batches:
        ids = batch.column("file_id").to_pylist()
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        for fid, path, content in zip(ids, paths, contents):
            try:
                name, rows = xlsx.read_rows(content)
            except xlsx.UnreadableWorkbook:
                out.append((fid, path, False, None, None, None, None, None, None))
            else:
                header = rows[0][1] if rows else []
                kind = name if expected is not None and expected.get(name) == header else None
                out.append((fid, path, True, name, kind, None, None, header, None))
                out.extend(
                    (fid, path, True, name, kind, n, i == 0, cells, kinds)
                    for i, (n, cells, kinds) in enumerate(rows)
                )
            if len(out) >= _FLUSH_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], schema=_ARROW_SCHEMA)
                out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], schema=_ARROW_SCHEMA)


_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def decode_workbooks(files: DataFrame, partitions: int | None = None, expected: dict | None = None) -> DataFrame:
    """Decode the first sheet of every listed workbook (one record per file plus one per row).

    File records have a NULL ``row_number``; their ``cells`` hold the first
    row (the header) and ``readable`` tells whether the content decoded.
    With ``expected`` (sheet name → exact header), ``export_kind`` names the
    export of every record whose workbook matches one, else it is NULL.

    Decoding is CPU-bound per file, while Parquet or ``binaryFile`` splits
    pack many small workbooks into one task; the files are therefore spread
    by ``file_id`` over ``partitions`` tasks (default: every core of the
    cluster). The explicit count keeps adaptive execution from merging the
    small binary partitions back together. Arrow batches are bounded by
    bytes (64 MB unless the session sets its own limit), so a batch never
    holds more workbook bytes than that, however large the files.
    """
    spark = files.sparkSession
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, str(64 * 1024 * 1024))
    n = partitions or spark.sparkContext.defaultParallelism
    listing = files.select("file_id", "path", "content").repartition(n, "file_id")
    return listing.mapInArrow(functools.partial(_decode, expected=expected), DECODED_SCHEMA)


def sheet_rows(decoded: DataFrame, with_kinds: bool = False) -> DataFrame:
    """The row records: ``file_id, path, sheet_name, row_number, cells`` (and ``is_header, kinds``)."""
    cols = ["file_id", "path", "sheet_name", "row_number", "cells"] + (
        ["is_header", "kinds", "export_kind"] if with_kinds else []
    )
    return decoded.filter(F.col("row_number").isNotNull()).select(*cols)


def file_status(decoded: DataFrame) -> DataFrame:
    """The file records: ``file_id, path, readable, sheet_name, header``."""
    return decoded.filter(F.col("row_number").isNull()).select(
        "file_id", "path", "readable", "sheet_name", "export_kind", F.col("cells").alias("header")
    )


def list_workbooks(spark: SparkSession, folder: str, suffix: str = ".xlsx", paths: list[str] | None = None,
                   empty: list[tuple[str, int]] | None = None) -> DataFrame:
    """A landing folder as a workbook listing: ``file_id, path, modified_ts, size_bytes, content``.

    With ``paths``, only these files of the folder are listed and read.
    ``file_id`` is a hash of path and modification time, so a re-upload under
    the same path is a different file. Spark's file sources skip zero-length
    files, so those are added back from the folder's listing (as empty
    content) and end up quarantined as unreadable instead of vanishing. That listing takes long for
    many files; a caller that has it already passes it as ``empty``.
    """
    empty = HadoopFS(spark, folder).empty_files(folder, suffix) if empty is None else empty
    if paths is not None:
        wanted = set(paths)
        empty = [e for e in empty if e[0] in wanted]
    columns = ["path", "_millis", F.lit(0).cast("bigint").alias("size_bytes"), F.lit(b"").cast("binary").alias("content")]
    found = spark.createDataFrame(empty, "path string, _millis bigint").select(*columns)
    # File sources take paths for patterns, so characters that mean something there are escaped.
    chosen = folder if paths is None else [re.sub(r"([\\{}\[\]*?,])", r"\\\1", p) for p in paths]
    if chosen:
        reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}").option("recursiveFileLookup", "true")
        found = reader.load(chosen).select(
            "path", F.unix_millis("modificationTime").alias("_millis"), F.col("length").alias("size_bytes"), "content",
        ).where("size_bytes > 0").unionByName(found)
    # The id hashes the instant (epoch milliseconds), so it does not depend on the session time zone.
    return found.select(
        F.xxhash64("path", "_millis").alias("file_id"),
        "path",
        F.timestamp_millis("_millis").cast("timestamp_ntz").alias("modified_ts"),
        "size_bytes",
        "content",
    )
