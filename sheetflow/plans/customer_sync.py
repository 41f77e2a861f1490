"""Keyed sync of the customers table into its published copy.

The source is the customers table (``customers_model``) keyed by
``customer_id``; the target is the published customers table, which also
holds ``crm_segment``, a column no job writes. Where the source has several
distinct rows for one key, one fixed row per key applies (the greatest by
value), so repeated runs agree and a second sync changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.operators import sync as ops
from sheetflow.plans.models import customers_model
from sheetflow.plans.sales import CUSTOMER_COLUMNS
from sheetflow.sinks.dataset import DatasetStore
from sheetflow.session import new_work_dir
from sheetflow.sources.exports import read_table, table_path
from sheetflow.sources.tables import read_keys

KEYS = ["customer_id"]
TARGET = "target_customers"


def _source(spark, folder) -> DataFrame:
    return customers_model(spark, folder)


def _source_keys(spark, folder) -> DataFrame:
    """The keys of the customers table; the country lookup neither adds nor drops any."""
    return read_table(spark, folder, "shop_customers").select(F.col("id").alias("customer_id"))


def _resolved(spark, folder) -> DataFrame:
    return ops.resolve_source(_source(spark, folder), KEYS)


def target_key_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The primary keys held by the published customers table (only the key column is read)."""
    return read_keys(spark, table_path(folder, TARGET), KEYS, "customer_id string")


TARGET_KEY_SCAN_SQL = "SELECT customer_id FROM target_customers"


def stale_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Published customer keys that the new customers source no longer has."""
    return ops.stale_keys(read_table(spark, folder, TARGET), _source_keys(spark, folder), KEYS)


STALE_KEYS_SQL = r"""
SELECT customer_id FROM target_customers t
WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT DISTINCT * FROM shop_customers) c
  LEFT JOIN (SELECT DISTINCT * FROM geo_lookup) g ON c.country_code = g.country
  WHERE c.id = t.customer_id)
"""


def delete_stale(spark: SparkSession, folder: str) -> DataFrame:
    """The published customers rows whose key is still in the source, unchanged."""
    return ops.delete_stale(read_table(spark, folder, TARGET), _source_keys(spark, folder), KEYS)


DELETE_STALE_SQL = r"""
SELECT * FROM target_customers t
WHERE EXISTS (SELECT 1 FROM shop_customers c WHERE c.id = t.customer_id)
"""


def upsert_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The published customers table after upserting the source: inserts and updates, no deletes."""
    return ops.upsert(read_table(spark, folder, TARGET), _resolved(spark, folder), KEYS, CUSTOMER_COLUMNS)


def sync_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer key of either side tagged insert, update, unchanged or delete."""
    return ops.change_set(read_table(spark, folder, TARGET), _resolved(spark, folder), KEYS, CUSTOMER_COLUMNS[1:])


def sync_into_store(store: DatasetStore, table: str, source: DataFrame, keys: list[str],
                    declared: list[str], allow_delete_all: bool = False) -> dict:
    """Sync ``source`` into ``table`` of ``store`` and commit it as one new version.

    Raises before writing anything on a NULL source key or an empty source
    (unless ``allow_delete_all``), so the published version stays as it was.
    """
    target = store.read(table) if store.has_table(table) else source.limit(0)
    new_table, counts = ops.sync(target, source, keys, declared, allow_delete_all)
    folder = store.write_table(table, new_table)
    store.commit({table: folder}, note={table: counts})
    return counts


#: The largest share of published customers that a guarded sync may delete.
ALLOWED_LOSS = 0.10
#: Keys that a sketch of keys holds, as a power of two. With fewer keys the estimate is exact.
SKETCH_BITS = 16


def estimated_loss(target: DataFrame, source: DataFrame, key: str, allowed: float = ALLOWED_LOSS) -> DataFrame:
    """One row that tells, before any join, how many target keys a sync with ``source`` would delete.

    Returns ``target_keys, lost_keys, lost_share, refused``. Each side becomes one sketch of its keys,
    and the difference of both is estimated. A sync is refused if it would delete more than the
    ``allowed`` share, or if the source is empty.
    """
    sides = target.select(F.col(key).alias("held"), F.lit(None).alias("left")).unionAll(source.select(F.lit(None), F.col(key)))
    sketch = lambda side: F.theta_sketch_agg(side, SKETCH_BITS).alias(side)
    counted = sides.agg(F.count("held").alias("target_keys"), F.count("left").alias("source_keys"), sketch("held"), sketch("left"))
    counted = counted.withColumn("lost_keys", F.theta_sketch_estimate(F.theta_difference("held", "left")))
    share = F.when(F.col("target_keys") > 0, F.col("lost_keys") / F.col("target_keys")).otherwise(0.0)
    counted = counted.withColumn("lost_share", share)
    return counted.select("target_keys", "lost_keys", "lost_share", ((F.col("lost_share") > allowed) | (F.col("source_keys") == 0)).alias("refused"))


def sync_delete_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a sync of the customer export would delete too many published customers."""
    return estimated_loss(read_table(spark, folder, TARGET), _source_keys(spark, folder), KEYS[0])


def sync_customers_guarded(spark: SparkSession, folder: str, location: str | None = None, allowed: float = ALLOWED_LOSS) -> DataFrame:
    """As :func:`sync_customers`, but raises before it starts if the sync would delete too many customers."""
    store = DatasetStore(spark, location) if location else None
    target = store.read("customers") if store and store.has_table("customers") else read_table(spark, folder, TARGET)
    loss = estimated_loss(target, _source_keys(spark, folder), KEYS[0], allowed).first()
    if loss["refused"]:
        raise ValueError(f"the sync would delete about {loss['lost_keys']} of {loss['target_keys']} customers; nothing was changed")
    return sync_customers(spark, folder, location)


def sync_customers(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Mirror the customers source into a published copy of the customers table; return the result.

    The published table starts as ``target_customers`` of ``folder`` (adopted
    without copying) in a dataset at ``location`` (a fresh folder under the
    shared checkpoint root by default); the synced table is committed as the
    next version and read back.
    """
    store = DatasetStore(spark, location or new_work_dir(spark, "sync_customers"))
    if not store.has_table("customers"):
        store.adopt({"customers": table_path(folder, TARGET)})
    sync_into_store(store, "customers", _source(spark, folder), KEYS, CUSTOMER_COLUMNS)
    return store.read("customers")


def sync_second_run(spark: SparkSession, folder: str) -> DataFrame:
    """Sync once, then classify a second sync of the same source: all keys must be unchanged."""
    synced = sync_customers(spark, folder)
    changes = ops.change_set(synced, _resolved(spark, folder), KEYS, CUSTOMER_COLUMNS[1:])
    actions = ["insert", "update", "delete", "unchanged"]
    counted = changes.agg(*[F.count_if(F.col("action") == a).alias(a) for a in actions])
    rows = F.array(*[F.struct(F.lit(a).alias("action"), F.col(a).alias("keys")) for a in actions])
    return counted.select(F.explode(rows).alias("r")).select("r.action", "r.keys")
