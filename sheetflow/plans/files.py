"""File jobs: CSV round trips and loads, the named BI export, typed inserts, workbooks to extract."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.operators.checks import TableDefinition, split_valid
from sheetflow.plans.models import customers_model, products_model
from sheetflow.plans.publish import extract_stats, publish_extract
from sheetflow.plans.sales import PRODUCTS_EXTRACT
from sheetflow.plans.workbooks import EXPORT_HEADERS, EXPORT_TABLES, stage_batch
from sheetflow.session import HadoopFS, new_work_dir
from sheetflow.sinks.csv import write_csv, write_single_csv
from sheetflow.sinks.dataset import DatasetStore
from sheetflow.sources.csv import load_csv_typed, read_csv_text
from sheetflow.sources.exports import read_table


def csv_roundtrip(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Write the product export as CSV with a header and read it back as text, unchanged."""
    products = read_table(spark, folder, "shop_products")
    path = f"{location or new_work_dir(spark, 'csv_roundtrip')}/shop_products"
    write_csv(products, path)
    return read_csv_text(spark, path, columns=products.columns)


CSV_ROUNDTRIP_SQL = "SELECT * FROM shop_products"


def csv_load_typed(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Stage distinct products as CSV with the text NULL for nulls, then load them by position.

    Rows whose price text is present but not an integer are rejected and
    kept beside the staged file (``rejected/``) with the failing column.
    """
    base = location or new_work_dir(spark, "csv_load_typed")
    staged = f"{base}/products_csv"
    write_csv(read_table(spark, folder, "shop_products").dropDuplicates(), staged, null_token="NULL")
    loaded, rejected = load_csv_typed(spark, staged, PRODUCTS_EXTRACT, null_token="NULL")
    rejected.write.parquet(f"{base}/rejected")
    return loaded


CSV_LOAD_TYPED_SQL = r"""
SELECT CASE WHEN product_id = 'NULL' THEN NULL ELSE product_id END AS product_id,
       CASE WHEN product_name = 'NULL' THEN NULL ELSE product_name END AS product_name,
       CASE WHEN category = 'NULL' THEN NULL ELSE category END AS category,
       CASE WHEN specs = 'NULL' THEN NULL ELSE specs END AS specs,
       TRY_CAST(regexp_extract(price_USD, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS price_USD
FROM (SELECT DISTINCT * FROM shop_products)
WHERE price_USD IS NULL OR price_USD = 'NULL'
   OR TRY_CAST(regexp_extract(price_USD, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NOT NULL
"""


def csv_export_named(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Write the customers table as one CSV file ``customers.csv/customers.csv`` and read it back."""
    out = f"{location or new_work_dir(spark, 'csv_export')}/customers.csv"
    path = write_single_csv(customers_model(spark, folder), out, "customers.csv",
                            order=[F.col("customer_id").asc_nulls_first()])
    return read_csv_text(spark, path)


def insert_into_table(spark: SparkSession, df: DataFrame, definition: TableDefinition, location: str,
                      table: str | None = None) -> tuple[str, DataFrame]:
    """Create a catalog table from ``definition`` at ``location`` and insert ``df`` by position.

    Rows breaking NOT NULL or a length limit are not inserted; they are
    returned with the broken rules. Returns ``(table name, rejected rows)``.
    """
    table = table or f"sheetflow_{definition.name}_{uuid.uuid4().hex[:8]}"
    columns = ", ".join(
        f"`{c.name}` {c.type}{'' if c.nullable else ' NOT NULL'}" for c in definition.columns
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{table}` ({columns}) USING parquet LOCATION '{location}'")
    positional = df.toDF(*definition.names)
    valid, rejected = split_valid(positional, definition)
    valid.write.insertInto(table)
    return table, rejected


def insert_rows(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Insert the products rows by position into the declared products table; read the table back."""
    base = location or new_work_dir(spark, "insert_rows")
    table, rejected = insert_into_table(spark, products_model(spark, folder), PRODUCTS_EXTRACT, f"{base}/products")
    rejected.write.parquet(f"{base}/rejected")
    return spark.table(table)


INSERT_ROWS_SQL = r"""
SELECT * FROM (
  SELECT product_id, product_name, category, specs,
         TRY_CAST(regexp_extract(price_USD, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS price_USD
  FROM (SELECT DISTINCT * FROM shop_products))
WHERE product_id IS NOT NULL AND coalesce(length(product_id) <= 255, true)
  AND coalesce(length(product_name) <= 255, true) AND coalesce(length(category) <= 255, true)
  AND coalesce(length(specs) <= 255, true)
"""


def staged_exports(spark: SparkSession, run_folder: str) -> dict[str, DataFrame]:
    """The staged CSV files of one staging run, combined per export kind, as all-text exports."""
    fs = HadoopFS(spark, run_folder)
    exports = {}
    for kind, cols in EXPORT_HEADERS.items():
        path = f"{run_folder}/{kind}"
        if fs.exists(path):
            exports[EXPORT_TABLES[kind]] = read_csv_text(spark, path, columns=cols).select(*cols)
        else:
            exports[EXPORT_TABLES[kind]] = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in cols))
    return exports


def workbooks_to_extract(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Raw workbooks to a published extract: stage as CSV, combine per kind, build, check, publish."""
    base = location or new_work_dir(spark, "workbooks_to_extract")
    _, _, run = stage_batch(spark, read_table(spark, folder, "workbook_files"), f"{base}/staging")
    exports = staged_exports(spark, run)
    version = publish_extract(spark, exports, f"{base}/extract")
    return extract_stats(DatasetStore(spark, f"{base}/extract"), version)
