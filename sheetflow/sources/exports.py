"""Read the staged sales exports of a folder as all-text tables.

A folder holds one Parquet dataset per export, named ``<export>.parquet``.
Reads are lazy, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The five exports of the shop and their columns, in stored order.
EXPORT_COLUMNS = {
    "shop_orders": [
        "id", "customer_id", "product_id", "purchase_ts", "currency",
        "local_price", "usd_price", "purchase_platform",
    ],
    "order_status": ["order_id", "purchase_ts", "ship_ts", "delivery_ts", "refund_ts"],
    "shop_customers": ["id", "marketing_channel", "account_creation_method", "created_on", "country_code"],
    "geo_lookup": ["country", "region", "currency"],
    "shop_products": ["product_id", "product_name", "category", "specs", "price_USD"],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder`` as a lazy DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def read_with_position(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table plus ``_file`` and ``_row``: its export order (file path, row within the file).

    Both come from the Parquet reader's file metadata, so the position is
    exact however the files are split into tasks.
    """
    df = read_table(spark, folder, name)
    return df.select(
        *df.columns,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def read_exports(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    """The named exports (all five by default) as a dict of lazy DataFrames."""
    return {n: read_table(spark, folder, n) for n in (names or EXPORT_COLUMNS)}
