"""A table that keeps every version of its rows, for reports on values that a sync overwrites or deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.plans.quality import last_row_per_key
from sheetflow.plans.sales import CUSTOMER_COLUMNS
from sheetflow.session import new_work_dir
from sheetflow.sinks.dataset import DatasetStore
from sheetflow.sources.exports import read_table


def next_versions(history: DataFrame, rows: DataFrame, load: int) -> DataFrame:
    """``history`` after a load that holds exactly ``rows``.

    A version has the columns of ``rows``, ``from_load`` and ``ended_load`` (NULL while it is current). Rows
    equal in every column (NULL equals NULL) keep their version. Changed and vanished rows end theirs,
    and changed and new rows begin one. Only whole rows are compared, so this is one aggregate without
    a join, and loading the same rows again changes nothing.
    """
    columns = rows.columns
    current = history.where("ended_load is null").select(*columns, "from_load", F.lit(False).alias("_loaded"))
    loaded = rows.select(*columns, F.lit(None).cast("int").alias("from_load"), F.lit(True).alias("_loaded"))
    merged = current.unionByName(loaded).groupBy(*columns).agg(F.min("from_load").alias("_from"), F.max("_loaded").alias("_loaded"))
    versions = merged.select(
        *columns, F.coalesce("_from", F.lit(load)).alias("from_load"), F.when(~F.col("_loaded"), F.lit(load)).alias("ended_load"))
    return history.where("ended_load is not null").unionByName(versions)


def load_history(store: DatasetStore, table: str, rows: DataFrame, load: int) -> DataFrame:
    """Continue the history in ``table`` with a load, committed as one new version of the dataset."""
    empty = rows.limit(0).select("*", F.lit(None).cast("int").alias("from_load"), F.lit(None).cast("int").alias("ended_load"))
    history = store.read(table) if store.has_table(table) else empty
    store.commit({table: store.write_table(table, next_versions(history, rows, load))})
    return store.read(table)


def exported_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One customers row per exported id: its last row, with the first lookup row of its country by region and currency."""
    first = F.min(F.struct(F.col("region").isNull(), "region", F.col("currency").isNull(), "currency")).alias("_first")
    geo = read_table(spark, folder, "geo_lookup").groupBy("country").agg(first).select("country", "_first.region", "_first.currency")
    customers = last_row_per_key(spark, folder).withColumnRenamed("id", "customer_id")
    return customers.join(geo, F.col("country_code") == F.col("country"), "left").select(*CUSTOMER_COLUMNS)


def customers_history(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Every version of each customer over two loads: the published customers, then the new export."""
    store = DatasetStore(spark, location or new_work_dir(spark, "customers_history"))
    load_history(store, "customers", read_table(spark, folder, "target_customers").select(*CUSTOMER_COLUMNS), 1)
    return load_history(store, "customers", exported_customers(spark, folder), 2)
