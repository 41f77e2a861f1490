"""Write CSV for staging and for BI tools.

Sharded output (one file per task) is the default; :func:`write_single_csv`
is the opt-in single named file a BI tool expects, written by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetflow.session import HadoopFS
from sheetflow.sources.csv import NULL_TOKEN, escape_null_token

_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "compression": "none",
}


def write_csv(df: DataFrame, path: str, null_token: str = NULL_TOKEN, mode: str = "errorifexists",
              header: bool = True, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as CSV: NULL as ``null_token``, empty text as ``""``, nothing trimmed."""
    if null_token == NULL_TOKEN:
        texts = {c for c, kind in df.dtypes if kind == "string"}
        df = df.select(*[escape_null_token(df[f"`{c}`"]).alias(c) if c in texts else df[f"`{c}`"] for c in df.columns])
    writer = (
        df.write.options(**_DIALECT)
        .option("header", "true" if header else "false")
        .option("nullValue", null_token)
        .option("emptyValue", '""')
        .mode(mode)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def csv_line(cells: Column) -> Column:
    """An array of texts as one CSV record; NULL and empty text are empty fields, nothing is trimmed."""
    quoted = lambda c: F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    field = lambda c: F.when(F.rlike(c, F.lit('[",\r\n]')), quoted(c)).otherwise(F.coalesce(c, F.lit("")))
    return F.array_join(F.transform(cells, field), ",")


def write_single_csv(df: DataFrame, folder: str, file_name: str, order=None, null_token: str = NULL_TOKEN) -> str:
    """Replace ``folder`` with exactly one CSV file named ``file_name``; return its path.

    The rows are sorted (range-partitioned, in parallel) when ``order`` is
    given, then one task writes them in that order. Spark's own part file is
    renamed on the folder's file system; a failed rename raises. Only use
    this for outputs a single consumer must read as one file.
    """
    out = df.orderBy(*order) if order else df
    write_csv(out.coalesce(1), folder, null_token=null_token, mode="overwrite")
    fs = HadoopFS(df.sparkSession, folder)
    parts = [p for p in fs.glob(f"{folder}/part-*") if not p.endswith(".crc")]
    if len(parts) != 1:
        raise OSError(f"expected one part file in {folder}, found {len(parts)}")
    target = f"{folder.rstrip('/')}/{file_name}"
    fs.rename(parts[0], target)
    for leftover in fs.glob(f"{folder}/.part-*.crc"):
        fs.delete(leftover, recursive=False)
    return target
