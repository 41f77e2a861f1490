"""Upsert arriving customer rows into the published customers table, batch by batch.

Each micro-batch is resolved to the last row per id in export order (file
path, then row within the file), enriched from the country lookup, and
applied to the table as one committed version. The table is stored in hash
buckets of ``customer_id``, so a batch rewrites only the buckets it touches. The table keeps each row's
export position, so a row only replaces one that came earlier in export
order, whatever order the batches arrive in. A batch already committed is
skipped on replay, so a restart never applies a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.operators.joins import left_join
from sheetflow.operators.latest import last_per_key, one_per_key
from sheetflow.plans.sales import CUSTOMER_COLUMNS
from sheetflow.session import new_work_dir
from sheetflow.sinks.dataset import DatasetStore, bucket_of
from sheetflow.sources.exports import read_table, table_path
from sheetflow.streaming.common import stream_table

_POS = ["_file", "_row"]
_TABLE = "customers"


def _with_position(df: DataFrame) -> DataFrame:
    for c, t in (("_file", "string"), ("_row", "bigint")):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(t))
    return df


def apply_batch(store: DatasetStore, batch: DataFrame, geo: DataFrame, batch_id: int, buckets: int = 64) -> None:
    """Upsert one batch of positioned customer rows into the table of ``store``.

    The table is kept hash-bucketed on ``customer_id``: a batch reads and
    rewrites only the buckets its keys fall in (the first batch buckets a
    table that was published unbucketed). The touched bucket numbers are at
    most ``buckets`` values, so collecting them is bounded.
    """
    if store.manifest().get("note", {}).get("batch_id", -1) >= batch_id:
        return  # committed before a restart
    last = last_per_key(batch, ["id"], _POS, ["id", "marketing_channel", "account_creation_method",
                                             "created_on", "country_code", *_POS])
    enriched = left_join(last, geo.dropDuplicates(), "country_code", "country", drop="left")
    source = one_per_key(
        enriched.withColumnRenamed("id", "customer_id").select(*CUSTOMER_COLUMNS, *_POS), ["customer_id"]
    )
    layout = store.bucketing(_TABLE)
    cached = None
    if layout is None:
        target = _with_position(store.read(_TABLE))
    else:
        cached = source.withColumn("_b", bucket_of(["customer_id"], layout[1])).persist()
        touched = [r[0] for r in cached.select("_b").distinct().collect()]
        source = cached.drop("_b")
        target = _with_position(store.read(_TABLE, buckets=touched))
        buckets = layout[1]
    t = target.select("customer_id", *[F.col(c).alias(f"_t_{c}") for c in target.columns if c != "customer_id"],
                      F.lit(True).alias("_in_t"))
    s = source.select("customer_id", *[F.col(c).alias(f"_s_{c}") for c in source.columns if c != "customer_id"],
                      F.lit(True).alias("_in_s"))
    j = t.join(s, "customer_id", "full_outer")
    newer = F.col("_in_s") & (
        F.col("_in_t").isNull() | F.col("_t__file").isNull()
        | (F.struct("_s__file", "_s__row") > F.struct("_t__file", "_t__row"))
    )
    newer = F.coalesce(newer, F.lit(False))
    out = [F.col("customer_id")]
    for c in CUSTOMER_COLUMNS[1:] + _POS:
        out.append(F.when(newer, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
    out.append(F.col("_t_crm_segment").alias("crm_segment"))
    try:
        entry = store.write_buckets(_TABLE, j.select(*out), ["customer_id"], buckets, full=layout is None)
        store.commit({_TABLE: entry}, note={"batch_id": batch_id})
    finally:
        if cached is not None:
            cached.unpersist()


def customers_upsert_stream(spark: SparkSession, folder: str, location: str | None = None,
                            max_files_per_trigger: int | None = None, buckets: int = 64) -> DataFrame:
    """Stream the customer export into a copy of the published customers table; return the table."""
    base = location or new_work_dir(spark, "customers_upsert_stream")
    store = DatasetStore(spark, f"{base}/table")
    if not store.has_table(_TABLE):
        store.adopt({_TABLE: table_path(folder, "target_customers")})
    geo = read_table(spark, folder, "geo_lookup")
    stream = stream_table(spark, folder, "shop_customers", max_files_per_trigger)
    positioned = stream.select(
        *stream.columns, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    q = (
        positioned.writeStream.foreachBatch(lambda df, bid: apply_batch(store, df, geo, bid, buckets))
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return store.read(_TABLE).select(*CUSTOMER_COLUMNS, "crm_segment")
