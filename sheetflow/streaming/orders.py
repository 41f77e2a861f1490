"""Streaming order jobs: exact dedup of the order export, and the orders table kept up to date.

The orders table is maintained by one query that reads both exports. Its
dataset holds three tables, and each micro-batch changes them in one commit:

* ``order_rows`` and ``status_rows``: all different rows that have arrived, so
  a repeat is dropped and a partner is found however late it arrives
* ``orders``: the table itself, the batch model of the other two

The first batch is written as it comes. Later ones keep the tables in hash
buckets of the order id, and rebuild only the buckets that their ids fall in.
A batch already committed is skipped on replay, and one that stopped half-way
leaves nothing visible, so a restart neither repeats nor loses rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheetflow.plans.sales import price_columns, with_status
from sheetflow.session import HadoopFS, new_work_dir
from sheetflow.sinks.dataset import DatasetStore, bucket_of
from sheetflow.streaming.common import run_available, stream_table, use_disk_state


def dedup_stream(stream: DataFrame) -> DataFrame:
    """Exact repeats dropped, whenever they arrive (state keyed by the whole row)."""
    return stream.dropDuplicates()


def orders_stream_dedup(spark: SparkSession, folder: str, location: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the order export as a stream, drop exact repeats, write the distinct rows; read them back."""
    use_disk_state(spark)
    base = location or new_work_dir(spark, "orders_stream_dedup")
    stream = stream_table(spark, folder, "shop_orders", max_files_per_trigger)
    run_available(dedup_stream(stream), f"{base}/_checkpoint", f"{base}/distinct")
    return _read(spark, base, "distinct", stream.schema)


def _read(spark: SparkSession, base: str, folder: str, schema: StructType) -> DataFrame:
    # File-sink folders are read through their commit log; the schema is given so a folder
    # that has received no rows yet reads as empty instead of failing to infer one.
    path = f"{base}/{folder}"
    if not HadoopFS(spark, path).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def apply_batch(store: DatasetStore, batch: DataFrame, batch_id: int, buckets: int = 64) -> None:
    """Add a batch of rows, each with an ``order`` or a ``status``, and rebuild the orders they belong to.

    The touched bucket numbers are at most ``buckets`` values, so collecting them is bounded.
    """
    if store.manifest().get("note", {}).get("batch_id", -1) >= batch_id:
        return  # committed before a restart
    first, layout, touched = not store.has_table("orders"), store.bucketing("orders"), None
    if layout is not None:
        buckets = layout[1]
        ids = batch.select(F.coalesce("order.id", "status.order_id").alias("id"))
        touched = [r[0] for r in ids.select(bucket_of(["id"], buckets)).distinct().collect()]

    def write(table: str, rows: DataFrame, key: str) -> str | dict:
        if first:
            return store.write_table(table, rows)
        return store.write_buckets(table, rows, [key], buckets, full=layout is None)

    written = {}
    for table, kind, key in (("order_rows", "order", "id"), ("status_rows", "status", "order_id")):
        rows = batch.where(F.col(kind).isNotNull()).select(f"{kind}.*")
        if not first:
            rows = store.read(table, buckets=touched).unionByName(rows)
        written[table] = write(table, rows.dropDuplicates(), key)
    orders = with_status(*(store.read_written(written[table]) for table in ("order_rows", "status_rows")))
    written["orders"] = write("orders", price_columns(orders), "order_id")
    store.commit(written, note={"batch_id": batch_id})


def orders_model_stream(spark: SparkSession, folder: str, location: str | None = None,
                        max_files_per_trigger: int | None = None, buckets: int = 64) -> DataFrame:
    """Maintain the orders table from streams of order and status rows; return it once all is read."""
    base = location or new_work_dir(spark, "orders_model_stream")
    store = DatasetStore(spark, f"{base}/table")
    orders, status = (stream_table(spark, folder, name, max_files_per_trigger)
                      for name in ("shop_orders", "order_status"))
    arriving = orders.select(F.struct("*").alias("order"), F.lit(None).cast(status.schema).alias("status")).unionByName(
        status.select(F.lit(None).cast(orders.schema).alias("order"), F.struct("*").alias("status")))
    q = (
        arriving.writeStream.foreachBatch(lambda df, bid: apply_batch(store, df, bid, buckets))
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return store.read("orders")


ORDERS_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM shop_orders"
