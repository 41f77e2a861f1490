"""Read staged CSV files as text, or load them by position into a declared table.

The CSV dialect is the one :mod:`sheetflow.sinks.csv` writes: a header row,
double quotes with doubled-quote escapes, quoted line breaks, nothing trimmed
and one explicit token for NULL, so NULL, empty text, padding and multi-line
values all survive a round trip.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from sheetflow.operators.checks import TableDefinition, convert

# Executors need no installed copy of the record reader: it travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Written for NULL and read back as NULL. A text that is this token, or backslashes before it, gets one
#: more backslash in the file and loses it on reading, so no text is taken for NULL.
NULL_TOKEN = "\\N"


def escape_null_token(c: Column) -> Column:
    return F.when(F.rlike(c, F.lit(r"^\\+N$")), F.concat(F.lit("\\"), c)).otherwise(c)


def unescape_null_token(c: Column) -> Column:
    return F.when(F.rlike(c, F.lit(r"^\\{2,}N$")), F.substr(c, F.lit(2))).otherwise(c)


_DIALECT = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_csv_text(spark: SparkSession, path: str, null_token: str = NULL_TOKEN, columns: list[str] | None = None) -> DataFrame:
    """CSV files as all-text columns named by the header.

    ``multiLine`` makes each file one unsplittable task; keep many
    moderate files rather than one large one for parallelism.
    """
    reader = spark.read.options(**_DIALECT).option("nullValue", null_token).option("emptyValue", "")
    if columns is not None:
        reader = reader.schema(", ".join(f"`{c}` string" for c in columns)).option("enforceSchema", "false")
    df = reader.csv(path)
    if null_token != NULL_TOKEN:
        return df
    return df.select(*[unescape_null_token(df[f"`{c}`"]).alias(c) for c in df.columns])


def load_csv_typed(
    spark: SparkSession,
    path: str,
    definition: TableDefinition,
    null_token: str = "NULL",
) -> tuple[DataFrame, DataFrame]:
    """Load CSV by column position into ``definition``: ``(loaded, rejected)``.

    The header row is skipped and columns bind by position, not by name.
    A field exactly equal to ``null_token`` is NULL. Text converts by the
    strict rules; a row whose present text does not convert is rejected
    (returned with ``column_name`` and ``rule``) instead of loading a NULL.
    """
    raw_names = [f"_c{i}" for i in range(len(definition.columns))]
    raw = (
        spark.read.options(**_DIALECT)
        .option("nullValue", null_token)
        .option("emptyValue", "")
        .schema(", ".join(f"{n} string" for n in raw_names))
        .option("enforceSchema", "true")
        .csv(path)
    )
    typed = raw.select(
        *[convert(F.col(n), c.type).alias(c.name) for n, c in zip(raw_names, definition.columns)],
        *[F.col(n).alias(f"_text_{c.name}") for n, c in zip(raw_names, definition.columns) if c.type != "string"],
    )
    bad = F.lit(None).cast("string")
    for c in reversed([c for c in definition.columns if c.type != "string"]):
        bad = F.when(F.col(f"_text_{c.name}").isNotNull() & F.col(c.name).isNull(), F.lit(c.name)).otherwise(bad)
    tagged = typed.withColumn("_bad", bad)
    loaded = tagged.filter(F.col("_bad").isNull()).select(*definition.names)
    rejected = tagged.filter(F.col("_bad").isNotNull()).select(
        *definition.names, F.col("_bad").alias("column_name"), F.lit("bad_number").alias("rule")
    )
    return loaded, rejected


#: Records of CSV texts that leave a task together.
_RECORDS = 8192


def csv_records(files: DataFrame, text_col: str = "content") -> DataFrame:
    """Every record of CSV files that a column holds as text: the other columns, ``row_number`` and ``cells``.

    A file's first record has number 1. Quoted fields may hold commas, line breaks and doubled quotes;
    no text is trimmed, and an empty field is NULL. Blank lines are no records. Files are parsed one
    record at a time, each in one task.
    """
    others = [c for c in files.columns if c != text_col]

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)

        def some(rows: list[tuple[int, int, list]], batch: pa.RecordBatch) -> pa.RecordBatch:
            at, numbers, cells = zip(*rows, strict=True)
            kept = [batch.column(c).take(pa.array(at)) for c in others]
            return pa.record_batch(
                [*kept, pa.array(numbers, pa.int32()), pa.array(cells, pa.list_(pa.string()))], [*others, "row_number", "cells"])

        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column(text_col)):
                records = (r for r in csv.reader(io.StringIO(text.as_py() or "", newline="")) if r)
                for number, record in enumerate(records, 1):
                    rows.append((i, number, [field or None for field in record]))
                    if len(rows) == _RECORDS:
                        yield some(rows, batch)
                        rows = []
            if rows:
                yield some(rows, batch)

    schema = files.select(*others).schema.add("row_number", IntegerType()).add("cells", ArrayType(StringType()))
    return files.mapInArrow(parsed, schema)
