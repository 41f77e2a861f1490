"""From a landing folder of workbooks to the published sales tables, and checks of what was staged.

The staging area holds one CSV file with a header for each workbook, below its export kind and its
path within the landing folder::

    staging/export_kind=Orders/source_path=2024-03-01%2FOrders.xlsx/part-....csv

Spark writes and reads these as partitions, so the folders themselves say what is staged already, and
a run that stopped part way is simply continued.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.plans.publish import extract_stats, publish_extract
from sheetflow.plans.workbooks import EXPORT_HEADERS, EXPORT_TABLES, quarantine_reasons
from sheetflow.session import HadoopFS, new_work_dir
from sheetflow.sinks.csv import csv_line
from sheetflow.sinks.dataset import DatasetStore
from sheetflow.sources.csv import csv_records
from sheetflow.sources.exports import read_table
from sheetflow.sources.workbooks import decode_workbooks, file_status, list_workbooks, sheet_rows


def staged_files(spark: SparkSession, staging: str) -> DataFrame:
    """``export_kind, source_path, content`` of every staged CSV file."""
    if not any(name.startswith("export_kind=") for name in HadoopFS(spark, staging).list_names(staging)):
        return spark.createDataFrame([], "export_kind string, source_path string, content string")
    files = spark.read.format("binaryFile").load(staging)
    return files.select("export_kind", "source_path", F.make_valid_utf8(F.col("content").cast("string")).alias("content"))


def stage_missing(spark: SparkSession, landing: str, staging: str) -> DataFrame:
    """Stage every workbook of ``landing`` that has no staged file; return the unusable ones with ``reason``.

    Only the workbooks to stage are opened. They are decoded once, and one job writes the files of all
    export kinds.
    """
    root = HadoopFS(spark, landing).qualified(landing).rstrip("/") + "/"
    within = F.substr("path", F.lit(len(root) + 1))
    empty = HadoopFS(spark, landing).empty_files(landing, ".xlsx")
    listed = list_workbooks(spark, landing, empty=empty).select("path", within.alias("source_path"))
    missing = listed.join(staged_files(spark, staging).select("source_path"), "source_path", "left_anti")
    # The driver lists the folder for Spark's file source anyway, so it can hold these paths too.
    paths = [r["path"] for r in missing.select("path").collect()]
    decoded_at = new_work_dir(spark, "landed_workbooks")
    found = decode_workbooks(list_workbooks(spark, landing, paths=paths, empty=empty), expected=EXPORT_HEADERS)
    found.withColumn("source_path", within).write.parquet(decoded_at)
    decoded = spark.read.parquet(decoded_at)

    width = F.create_map(*[F.lit(x) for kind, header in EXPORT_HEADERS.items() for x in (kind, len(header))])[F.col("export_kind")]
    fields = F.transform(F.sequence(F.lit(1), width), lambda i: F.try_element_at("cells", i))
    rows = decoded.where("row_number is not null and export_kind is not null")
    lines = rows.select("export_kind", "source_path", "row_number", csv_line(fields).alias("value")).repartition("source_path")
    lines = lines.sortWithinPartitions("export_kind", "source_path", "row_number").drop("row_number")
    lines.write.mode("append").partitionBy("export_kind", "source_path").text(staging)
    status = decoded.where("row_number is null").withColumnRenamed("cells", "header")
    return quarantine_reasons(status).where("reason is not null").select("source_path", "reason")


def staged_exports(spark: SparkSession, staging: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """All staged files of each kind as one text table, and the files left out, with ``reason``.

    A file whose first record is not exactly its export's header is left out. The files are opened and
    parsed once: their records are written to a table that all later steps read.
    """
    parsed = csv_records(staged_files(spark, staging))
    parsed_at = new_work_dir(spark, "staged_records")
    parsed.write.partitionBy("export_kind").parquet(parsed_at)
    records = spark.read.schema(parsed.schema).parquet(parsed_at)
    header = F.create_map(*[x for kind, names in EXPORT_HEADERS.items() for x in (F.lit(kind), F.array(*map(F.lit, names)))])
    first = records.where("row_number = 1")
    unusable = first.where(~F.coalesce(F.col("cells") == header[F.col("export_kind")], F.lit(False)))
    unusable = unusable.select("source_path", F.lit("header_mismatch").alias("reason"))
    exports = {}
    for kind, names in EXPORT_HEADERS.items():
        # The kind is a partition column, so each export reads only its own files.
        rows = records.where((F.col("export_kind") == kind) & (F.col("row_number") > 1)).join(unusable, "source_path", "left_anti")
        exports[EXPORT_TABLES[kind]] = rows.select(*[F.try_element_at("cells", F.lit(i)).alias(c) for i, c in enumerate(names, 1)])
    return exports, unusable


def sales_from_landing(spark: SparkSession, folder: str, location: str) -> DataFrame:
    """Build and publish the sales tables from the workbooks that landed in ``folder``; report them as read back.

    Below ``location``, ``staging`` has a CSV file for each usable workbook, ``extract`` the published
    versions, and ``quarantine`` the unusable files of every run with the reason. Workbooks that have a
    staged file are not opened again, and staged files are used even if their workbook is gone.
    """
    location = location.rstrip("/")
    unusable = stage_missing(spark, folder, f"{location}/staging")
    exports, mismatched = staged_exports(spark, f"{location}/staging")
    unusable.unionByName(mismatched).withColumn("checked_ts", F.current_timestamp()).write.mode("append").parquet(f"{location}/quarantine")
    version = publish_extract(spark, exports, f"{location}/extract")
    return extract_stats(DatasetStore(spark, f"{location}/extract"), version)


def compare_staged(staged: DataFrame, workbooks: DataFrame) -> DataFrame:
    """How the records of staged CSV files differ from the rows of the workbooks they came from.

    ``staged`` has ``source_path, export_kind, content`` and ``workbooks`` has ``path, content``. Both
    sides count their copies of each row, so a repeated or lost repeat shows too. Rows match if all
    their texts do; missing cells at the end make no difference, nor does the order of rows. The
    workbook's columns are NULL if it is gone or unreadable.
    """
    files = workbooks.select(F.xxhash64("path").alias("file_id"), "path", "content")
    decoded = decode_workbooks(files.join(staged.select(F.col("source_path").alias("path")), "path", "left_semi"))
    filled = F.transform("cells", lambda c: F.nullif(c, F.lit("")))
    last = F.coalesce(F.array_max(F.transform(filled, lambda c, i: F.when(c.isNotNull(), i + 1))), F.lit(0))
    row = F.slice(filled, F.lit(1), last)

    none = F.lit(None)
    whole = {"kind": none.cast("string"), "readable": F.lit(False), "book": F.lit(0), "csv": F.lit(0), "row": none.cast("array<string>")}

    def side(df: DataFrame, path: str, **known) -> DataFrame:
        return df.select(F.col(path).alias("source_path"), *[known.get(c, value).alias(c) for c, value in whole.items()])

    sides = [
        side(staged, "source_path", kind=F.col("export_kind")),
        side(decoded.where("row_number is null"), "path", readable=F.col("readable")),
        side(decoded.where("row_number is not null and not is_header"), "path", book=F.lit(1), row=row),
        side(csv_records(staged.select("source_path", "content")).where("row_number > 1"), "source_path", csv=F.lit(1), row=row),
    ]
    rows = sides[0].unionByName(sides[1]).unionByName(sides[2]).unionByName(sides[3])
    copies = rows.groupBy("source_path", "row").agg(
        F.max("kind").alias("kind"), F.max("readable").alias("readable"), F.sum("book").alias("book"), F.sum("csv").alias("csv"))
    compared = copies.groupBy("source_path").agg(
        F.max("kind").alias("export_kind"), F.max("readable").alias("readable"), F.sum("book").alias("workbook_rows"), F.sum("csv").alias("csv_rows"),
        F.sum(F.greatest(F.col("book") - F.col("csv"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("csv") - F.col("book"), F.lit(0))).alias("extra_rows"))
    known = lambda c: F.when(F.col("readable"), F.col(c)).alias(c)
    return compared.select("source_path", "export_kind", known("workbook_rows"), "csv_rows", known("missing_rows"), known("extra_rows"))


def staged_csv_matches_export(spark: SparkSession, folder: str) -> DataFrame:
    """The staged CSV files of ``folder`` that lost, changed or repeated records of their workbook, and all others."""
    return compare_staged(read_table(spark, folder, "staged_csv"), read_table(spark, folder, "landed_workbooks"))
