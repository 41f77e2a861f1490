"""Workbook jobs: scan, infer types, quarantine and stage the raw sales workbooks.

One decode pass (``mapInArrow``, one task per file) feeds everything; the
rest is plain Spark: explode cells, aggregate kinds per column, compare
headers with a literal map, pick the latest file per path, write CSV.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.operators import sync as ops
from sheetflow.plans.staging_manifest import LISTING, _latest, changed_only_actions, skip_existing_actions
from sheetflow.session import new_work_dir
from sheetflow.sinks.csv import write_csv
from sheetflow.sinks.dataset import DatasetStore
from sheetflow.sources.csv import NULL_TOKEN
from sheetflow.sources.exports import read_table
from sheetflow.sources.workbooks import decode_workbooks, file_status, sheet_rows

# The five export kinds (first sheet name) and their exact header rows.
EXPORT_HEADERS = {
    "Orders": ["id", "customer_id", "product_id", "purchase_ts", "currency", "local_price", "usd_price",
               "purchase_platform"],
    "Order_Status": ["order_id", "purchase_ts", "ship_ts", "delivery_ts", "refund_ts"],
    "Customers": ["id", "marketing_channel", "account_creation_method", "created_on", "country_code"],
    "Geo_lookup": ["country", "region", "currency"],
    "Products": ["product_id", "product_name", "category", "specs", "price_USD"],
}

#: The export table each workbook kind feeds.
EXPORT_TABLES = {
    "Orders": "shop_orders", "Order_Status": "order_status", "Customers": "shop_customers",
    "Geo_lookup": "geo_lookup", "Products": "shop_products",
}


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "workbook_files")


def workbook_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-empty row of the first sheet of every readable workbook, as cell text."""
    return sheet_rows(decode_workbooks(_files(spark, folder)))


def infer_types(decoded: DataFrame) -> DataFrame:
    """``file_id, column_name, position, non_empty, inferred_type`` for each header cell."""
    header = file_status(decoded).filter("readable").select(
        "file_id", F.posexplode("header").alias("pos", "column_name")
    ).filter(F.col("column_name").isNotNull())
    data = sheet_rows(decoded, with_kinds=True).filter(~F.col("is_header"))
    cells = data.select(
        "file_id", F.posexplode(F.arrays_zip("cells", "kinds")).alias("pos", "c")
    ).filter(F.col("c.cells").isNotNull()).select("file_id", "pos", F.col("c.kinds").alias("kind"))
    kinds = cells.groupBy("file_id", "pos").agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_and(F.col("kind") == "date").alias("all_date"),
        F.bool_and(F.col("kind") == "int").alias("all_int"),
        F.bool_and(F.col("kind").isin("int", "float")).alias("all_num"),
        F.bool_and(F.col("kind") == "bool").alias("all_bool"),
    )
    j = header.join(kinds, ["file_id", "pos"], "left")
    inferred = (
        F.when(F.coalesce("n", F.lit(0)) == 0, F.lit("string"))
        .when(F.col("all_date"), F.lit("timestamp"))
        .when(F.col("all_int"), F.lit("bigint"))
        .when(F.col("all_num"), F.lit("double"))
        .when(F.col("all_bool"), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    return j.select(
        "file_id", "column_name", (F.col("pos") + 1).cast("int").alias("position"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("non_empty"), inferred.alias("inferred_type"),
    )


def workbook_scan_typed(spark: SparkSession, folder: str) -> DataFrame:
    """A column type inferred for every header column of every readable workbook."""
    return infer_types(decode_workbooks(_files(spark, folder)))


def quarantine_reasons(status: DataFrame) -> DataFrame:
    """File records with ``reason``: ``unreadable``, ``header_mismatch`` or NULL (stageable).

    ``status`` comes from workbooks decoded with ``expected=EXPORT_HEADERS``,
    which names the export kind of every workbook whose first sheet is one
    of the five exports with exactly its header.
    """
    reason = (
        F.when(~F.col("readable"), F.lit("unreadable"))
        .when(F.col("export_kind").isNull(), F.lit("header_mismatch"))
    )
    return status.withColumn("reason", reason)


def workbook_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook files that cannot be staged, with the reason."""
    status = quarantine_reasons(file_status(decode_workbooks(_files(spark, folder), expected=EXPORT_HEADERS)))
    return status.filter(F.col("reason").isNotNull()).select("file_id", "path", "reason")


# --- staging --------------------------------------------------------------------------------


def _records(rows: DataFrame, kind: str) -> DataFrame:
    """Rows of one kind as export columns, fields by header position (header row included first)."""
    cols = EXPORT_HEADERS[kind]
    return rows.select(
        "file_id", "row_number",
        *[F.try_element_at("cells", F.lit(i + 1)).alias(c) for i, c in enumerate(cols)],
    )


def stage_files(
    spark: SparkSession,
    files: DataFrame,
    location: str,
    mode: str = "all",
    manifest: DataFrame | None = None,
    null_token: str = NULL_TOKEN,
) -> DataFrame:
    """Stage workbooks as CSV under ``location``; return ``file_id, path, export_kind, staged_rows``.

    See :func:`stage_batch`, which also returns the quarantined files.
    """
    return stage_batch(spark, files, location, mode, manifest, null_token)[0]


def stage_batch(
    spark: SparkSession,
    files: DataFrame,
    location: str,
    mode: str = "all",
    manifest: DataFrame | None = None,
    null_token: str = NULL_TOKEN,
):
    """Stage workbooks as CSV under ``location``: ``(report, quarantine, run folder)``.

    ``mode``: ``all`` stages the latest file of every path; ``every`` stages
    every listed file (each upload on its own); ``skip_existing`` skips
    paths the manifest names; ``changed_only`` also restages files whose
    size or time changed. Only the listing and the manifest decide;
    workbook content is read only for files to stage. Quarantined files are
    not staged. Each staged workbook becomes one CSV file with a header,
    ``<location>/files/<run>/<kind>/file_id=<id>/part-*.csv``, and the
    manifest at ``<location>/manifest`` gets one row per staged path,
    replacing that path's earlier row, committed as one new version.
    """
    listing = files.select(*LISTING)
    if mode == "every":
        chosen = listing.select("file_id")
    elif mode == "all" or manifest is None:
        chosen = _latest(listing).select("file_id")
    elif mode == "skip_existing":
        latest = _latest(listing)
        todo = skip_existing_actions(listing, manifest).filter("action = 'stage'").select("path")
        chosen = latest.join(todo, "path", "left_semi").select("file_id")
    elif mode == "changed_only":
        chosen = changed_only_actions(listing, manifest).filter("action = 'stage'").select("file_id")
    else:
        raise ValueError(f"unknown staging mode {mode!r}")

    run = f"{location.rstrip('/')}/files/{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}"
    picked = files.join(chosen, "file_id", "left_semi")
    # Decode once into a table in the shared folder: every later step reads it,
    # and a lost executor costs a re-read of that table, not a re-decode.
    decoded_path = f"{run}/_decoded"
    # Partitioned by export kind (the five exports, '_other' for files to quarantine), so each
    # kind's rows are one folder: no join with the file statuses, no rescans per kind.
    kinds = F.coalesce(F.col("export_kind"), F.lit("_other"))
    decode_workbooks(picked, expected=EXPORT_HEADERS).withColumn("_kind", kinds) \
        .write.partitionBy("_kind").parquet(decoded_path)
    decoded = spark.read.parquet(decoded_path)

    reasons = quarantine_reasons(file_status(decoded))
    quarantine_path = f"{run}/_quarantine"
    reasons.filter(F.col("reason").isNotNull()).select("file_id", "path", "reason").write.parquet(quarantine_path)
    status = reasons.filter(F.col("reason").isNull())
    rows = decoded.filter((F.col("_kind") != "_other") & F.col("row_number").isNotNull()).select(
        "file_id", "path", "sheet_name", "row_number", "cells", "is_header", "kinds", "_kind"
    )

    for kind in EXPORT_HEADERS:
        of_kind = rows.filter(F.col("_kind") == kind)
        records = _records(of_kind, kind).repartition("file_id").sortWithinPartitions("file_id", "row_number")
        # The header row is written as the first record of each file, so a
        # header-only workbook still gets its file; readers use header=true.
        write_csv(records.drop("row_number"), f"{run}/{kind}", null_token=null_token, header=False,
                  partition_by=["file_id"])

    counts = rows.groupBy("file_id").agg(F.count_if(~F.col("is_header")).alias("staged_rows"))
    report = status.join(counts, "file_id", "left").select(
        "file_id", "path", F.col("sheet_name").alias("export_kind"),
        F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows"),
    )
    report_path = f"{run}/_report"
    report.write.parquet(report_path)
    report = spark.read.parquet(report_path)

    new_rows = report.join(listing, ["file_id", "path"]).select(
        F.col("path").alias("source_path"),
        F.concat_ws("/", F.lit(run), F.col("export_kind"), F.concat(F.lit("file_id="), F.col("file_id").cast("string")))
        .alias("staged_path"),
        F.col("size_bytes").alias("source_size"),
        F.col("modified_ts").alias("source_modified_ts"),
        F.localtimestamp().alias("staged_ts"),
        F.col("staged_rows").alias("row_count"),
    )
    # Of several uploads of one path, the manifest names the latest.
    newest = F.struct("source_modified_ts", "staged_path")
    new_rows = new_rows.groupBy("source_path").agg(F.max_by(F.struct(*new_rows.columns), newest).alias("_row")).select("_row.*")
    store = DatasetStore(spark, f"{location.rstrip('/')}/manifest")
    current = store.read("staged_files") if store.has_table("staged_files") else (
        manifest if manifest is not None else new_rows.limit(0)
    )
    if mode == "every":  # uploads may arrive out of order
        held = current.select("source_path", F.col("source_modified_ts").alias("_held"))
        new_rows = new_rows.join(held, "source_path", "left").where("_held IS NULL OR _held <= source_modified_ts").drop("_held")
    merged = ops.upsert(current, new_rows, ["source_path"], new_rows.columns)
    store.commit({"staged_files": store.write_table("staged_files", merged)})
    return report, spark.read.parquet(quarantine_path), run


def stage_workbooks(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Stage the current, valid workbooks as CSV, one file per workbook, grouped by export kind."""
    location = location or new_work_dir(spark, "stage_workbooks")
    return stage_files(spark, _files(spark, folder), location)


def restart_missing(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Restart staging after a stop: stage the workbooks without a staged file; ``path, action`` for every path."""
    manifest = read_table(spark, folder, "staged_files")
    files = _files(spark, folder)
    stage_files(spark, files, location or new_work_dir(spark, "restart_staging"), "skip_existing", manifest)
    return skip_existing_actions(files, manifest)


def restart_changed(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """As :func:`restart_missing`, but workbooks edited or uploaded again since are staged anew too."""
    manifest = read_table(spark, folder, "staged_files")
    files = _files(spark, folder)
    stage_files(spark, files, location or new_work_dir(spark, "restart_staging"), "changed_only", manifest)
    return changed_only_actions(files, manifest)


def staged_manifest(spark: SparkSession, location: str) -> DataFrame:
    """The manifest of the staging area at ``location``."""
    return DatasetStore(spark, f"{location.rstrip('/')}/manifest").read("staged_files")


_SPARK_TYPES = {"timestamp": "timestamp_ntz", "bigint": "bigint", "double": "double", "boolean": "boolean",
                "string": "string"}


def typed_export(decoded: DataFrame, kind: str, types: dict[str, str] | None = None) -> DataFrame:
    """The data rows of every valid workbook of one export kind as a typed table.

    ``decoded`` comes from ``decode_workbooks(..., expected=EXPORT_HEADERS)``.

    Column types are inferred over all files of the kind together (dates →
    timestamp, whole numbers → bigint, other numbers → double, booleans →
    boolean, anything mixed → string), or taken from ``types`` when given,
    which skips the inference pass. Values that do not fit the column's
    type become NULL. The inference is one aggregate whose result has one
    row per column, so only that travels to the driver.
    """
    cols = EXPORT_HEADERS[kind]
    rows = sheet_rows(decoded, with_kinds=True).filter(~F.col("is_header") & (F.col("export_kind") == kind))
    if types is None:
        cells = rows.select(F.posexplode(F.arrays_zip("cells", "kinds")).alias("pos", "c")).filter(
            F.col("c.cells").isNotNull() & (F.col("pos") < len(cols))
        )
        inferred = cells.groupBy("pos").agg(
            F.bool_and(F.col("c.kinds") == "date").alias("all_date"),
            F.bool_and(F.col("c.kinds") == "int").alias("all_int"),
            F.bool_and(F.col("c.kinds").isin("int", "float")).alias("all_num"),
            F.bool_and(F.col("c.kinds") == "bool").alias("all_bool"),
        ).collect()
        types = {c: "string" for c in cols}
        for r in inferred:
            t = ("timestamp" if r.all_date else "bigint" if r.all_int else "double" if r.all_num
                 else "boolean" if r.all_bool else "string")
            types[cols[r.pos]] = t
    out = []
    for i, c in enumerate(cols):
        text = F.try_element_at("cells", F.lit(i + 1))
        t = _SPARK_TYPES[types.get(c, "string")]
        if t == "boolean":
            out.append(F.when(text == "TRUE", F.lit(True)).when(text == "FALSE", F.lit(False)).alias(c))
        elif t == "string":
            out.append(text.alias(c))
        else:
            out.append(text.try_cast(t).alias(c))
    return rows.select(*out)
