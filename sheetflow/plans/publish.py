"""End-to-end publishing jobs: the extract path and the two database paths.

* extract:   exports -> orders, customers, products -> rule checks -> withheld rows
             quarantined -> the three tables (each ordered by its id) committed as one
             dataset version; ``keep_existing`` publishes only if no complete version exists
* database:  orders get a dense ``index`` key; rows with a NULL required column (and, for
             a full replacement, every row of a repeated key) are quarantined; each keyed
             table is then replaced in full, or synced (delete vanished keys, upsert all
             source rows) with one commit for all three tables

Targets are a :class:`~sheetflow.sinks.keyed.ParquetTarget` or a
:class:`~sheetflow.sinks.jdbc.JdbcTarget`; both offer ``create_tables``,
``overwrite``/``sync`` and ``read``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.operators.checks import TableDefinition, broken_rules, split_valid, withhold_repeated_keys
from sheetflow.operators.index import with_dense_index
from sheetflow.operators.profile import union_all
from sheetflow.plans.sales import (
    CUSTOMERS_DB, CUSTOMERS_EXTRACT, ORDER_COLUMNS, ORDERS_DB, ORDERS_EXTRACT, PRODUCTS_DB, PRODUCTS_EXTRACT,
    build_customers, build_orders, build_products,
)
from sheetflow.session import new_work_dir
from sheetflow.sinks.dataset import DatasetStore
from sheetflow.sinks.keyed import ParquetTarget
from sheetflow.sources.exports import read_exports, table_path

STAR = [("orders", ORDERS_EXTRACT), ("customers", CUSTOMERS_EXTRACT), ("products", PRODUCTS_EXTRACT)]


def build_star(exports: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three sales tables from the five exports (all text)."""
    return {
        "orders": build_orders(exports["shop_orders"], exports["order_status"]),
        "customers": build_customers(exports["shop_customers"], exports["geo_lookup"]),
        "products": build_products(exports["shop_products"]),
    }


def _quarantine_rows(name: str, rejected: DataFrame) -> DataFrame:
    data = [c for c in rejected.columns if c != "rules"]
    return rejected.select(
        F.lit(name).alias("table_name"), "rules", F.to_json(F.struct(*data)).alias("row")
    )


def publish_extract(
    spark: SparkSession,
    exports: dict[str, DataFrame],
    location: str,
    keep_existing: bool = False,
) -> str:
    """Build, check and publish the star as one new version at ``location``; return the version.

    With ``keep_existing`` a location that already holds a complete version
    is left untouched (nothing is built or written). A version that a
    stopped run left incomplete has no commit record, so it is never read
    and a rerun simply publishes a new one.
    """
    store = DatasetStore(spark, location)
    if keep_existing and store.has_complete_version(("orders", "customers", "products")):
        return store.current_version()
    tables, rejected = {}, []
    for name, df in build_star(exports).items():
        tables[name], bad = _write_checked(store, name, df, dict(STAR)[name])
        rejected.append(_quarantine_rows(name, bad))
    tables["quarantine"] = store.write_table("quarantine", union_all(rejected))
    return store.commit(tables, keep=False)


def _write_checked(store: DatasetStore, name: str, df: DataFrame, definition: TableDefinition) -> tuple[str, DataFrame]:
    """Write a table once, with a folder for each set of broken rules: ``(folder of the sound rows, the others)``.

    Rows are ordered by id, and by all other columns within it, so that an id with many rows is split
    between tasks. The rows that break rules have them in ``rules``.
    """
    rules = F.concat_ws(",", broken_rules(definition))
    tagged = df.withColumn("_broken", F.when(rules == "", "none").otherwise(rules))
    order = [F.col("_broken"), *(F.col(c).asc_nulls_first() for c in df.columns)]
    folder = store.write_table(name, tagged, order, partition_by=["_broken"])
    written = store.spark.read.schema(tagged.schema).parquet(f"{store.location}/{folder}")
    bad = written.where("_broken <> 'none'").withColumn("rules", F.split("_broken", ",")).drop("_broken")
    if not store.fs.exists(f"{store.location}/{folder}/_broken=none"):
        return store.write_table(name, df.limit(0)), bad
    return f"{folder}/_broken=none", bad


def extract_stats(store: DatasetStore, version: str | None = None) -> DataFrame:
    """Per published table: rows, distinct first-column values and exact price sums."""
    o, c, p = (store.read(n, version) for n in ("orders", "customers", "products"))
    none_dec = F.lit(None).cast("decimal(20,2)")
    none_big = F.lit(None).cast("bigint")
    return union_all([
        o.agg(F.lit("orders").alias("table_name"), F.count(F.lit(1)).alias("row_count"),
              F.countDistinct("order_id").alias("distinct_ids"),
              F.sum("local_price").cast("decimal(20,2)").alias("local_price_sum"),
              F.sum("usd_price").cast("decimal(20,2)").alias("usd_price_sum"), none_big.alias("price_usd_sum")),
        c.agg(F.lit("customers").alias("table_name"), F.count(F.lit(1)).alias("row_count"),
              F.countDistinct("customer_id").alias("distinct_ids"), none_dec.alias("local_price_sum"),
              none_dec.alias("usd_price_sum"), none_big.alias("price_usd_sum")),
        p.agg(F.lit("products").alias("table_name"), F.count(F.lit(1)).alias("row_count"),
              F.countDistinct("product_id").alias("distinct_ids"), none_dec.alias("local_price_sum"),
              none_dec.alias("usd_price_sum"), F.sum("price_USD").cast("bigint").alias("price_usd_sum")),
    ])


_SALES = ["shop_orders", "order_status", "shop_customers", "geo_lookup", "shop_products"]


def extract_publish(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Extract path: publish the checked star as one new version and report it as read back."""
    store_at = location or new_work_dir(spark, "extract")
    version = publish_extract(spark, read_exports(spark, folder, _SALES), store_at)
    return extract_stats(DatasetStore(spark, store_at), version)


def extract_publish_keep_existing(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Keep-existing rerun: publish only if ``location`` has no complete version; report the one in effect."""
    store_at = location or new_work_dir(spark, "extract")
    version = publish_extract(spark, read_exports(spark, folder, _SALES), store_at, keep_existing=True)
    return extract_stats(DatasetStore(spark, store_at), version)


EXTRACT_PUBLISH_SQL = r"""
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     s AS (SELECT DISTINCT * FROM order_status),
     om AS (SELECT o.id AS order_id, o.customer_id, o.product_id, o.currency,
                   TRY_CAST(regexp_extract(o.local_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DECIMAL(10,2)) AS local_price,
                   TRY_CAST(regexp_extract(o.usd_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DECIMAL(10,2)) AS usd_price,
                   o.purchase_platform, s.purchase_ts, s.ship_ts, s.delivery_ts, s.refund_ts
            FROM o LEFT JOIN s ON o.id = s.order_id),
     cm AS (SELECT c.id AS customer_id, c.marketing_channel, c.account_creation_method, c.created_on,
                   g.country, g.region, g.currency
            FROM (SELECT DISTINCT * FROM shop_customers) c
            LEFT JOIN (SELECT DISTINCT * FROM geo_lookup) g ON c.country_code = g.country),
     pm AS (SELECT product_id, product_name, category, specs,
                   TRY_CAST(regexp_extract(price_USD, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS price_USD
            FROM (SELECT DISTINCT * FROM shop_products)),
     op AS (SELECT * FROM om WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
              AND coalesce(length(order_id) <= 255, true) AND coalesce(length(customer_id) <= 255, true)
              AND coalesce(length(product_id) <= 255, true) AND coalesce(length(currency) <= 255, true)
              AND coalesce(length(purchase_platform) <= 255, true) AND coalesce(length(purchase_ts) <= 255, true)
              AND coalesce(length(ship_ts) <= 255, true) AND coalesce(length(delivery_ts) <= 255, true)
              AND coalesce(length(refund_ts) <= 255, true)),
     cp AS (SELECT * FROM cm WHERE customer_id IS NOT NULL
              AND coalesce(length(customer_id) <= 255, true) AND coalesce(length(marketing_channel) <= 255, true)
              AND coalesce(length(account_creation_method) <= 255, true) AND coalesce(length(created_on) <= 255, true)
              AND coalesce(length(country) <= 255, true) AND coalesce(length(region) <= 255, true)
              AND coalesce(length(currency) <= 255, true)),
     pp AS (SELECT * FROM pm WHERE product_id IS NOT NULL
              AND coalesce(length(product_id) <= 255, true) AND coalesce(length(product_name) <= 255, true)
              AND coalesce(length(category) <= 255, true) AND coalesce(length(specs) <= 255, true))
SELECT 'orders' AS table_name, count(*) AS row_count, count(DISTINCT order_id) AS distinct_ids,
       CAST(sum(local_price) AS DECIMAL(20,2)) AS local_price_sum, CAST(sum(usd_price) AS DECIMAL(20,2)) AS usd_price_sum,
       CAST(NULL AS BIGINT) AS price_usd_sum FROM op
UNION ALL
SELECT 'customers', count(*), count(DISTINCT customer_id), NULL, NULL, NULL FROM cp
UNION ALL
SELECT 'products', count(*), count(DISTINCT product_id), NULL, NULL, CAST(sum(price_USD) AS BIGINT) FROM pp
"""


# --- database paths ---------------------------------------------------------------------------


def database_sources(exports: dict[str, DataFrame], withhold_repeats: bool):
    """``(sources, quarantine, cached)``: the keyed sources, the rows withheld from them, and the
    frames kept in cache for both (the caller unpersists ``cached`` when the writes are done).

    Each model is computed once and persisted (memory, spilling to disk): the published rows and
    the quarantined rows are two filters over it.
    """
    star = build_star(exports)
    indexed = with_dense_index(star["orders"], ORDER_COLUMNS, "index")
    candidates = [
        (ORDERS_DB, indexed),
        (CUSTOMERS_DB, star["customers"]),
        (PRODUCTS_DB, star["products"].drop("specs")),
    ]
    sources, withheld, cached = [], [], []
    for definition, df in candidates:
        model = df.select(*definition.names).persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(model)
        valid, bad = split_valid(model, definition, check_length=False)
        withheld.append(_quarantine_rows(definition.name, bad))
        if withhold_repeats and definition is not ORDERS_DB:  # a dense index has no repeats
            valid, repeated = withhold_repeated_keys(valid, list(definition.primary_key))
            withheld.append(_quarantine_rows(
                definition.name, repeated.withColumn("rules", F.array(F.lit("repeated_key")))
            ))
        sources.append((definition, valid))
    return sources, union_all(withheld), cached


def database_stats(target) -> DataFrame:
    """Per keyed table: rows, distinct key values and exact price sums, as read back."""
    o, c, p = (target.read(n) for n in ("orders", "customers", "products"))
    none_dec = F.lit(None).cast("decimal(20,2)")
    none_big = F.lit(None).cast("bigint")
    return union_all([
        o.agg(F.lit("orders").alias("table_name"), F.count(F.lit(1)).alias("row_count"),
              F.countDistinct("index").alias("distinct_ids"),
              F.sum("local_price").cast("decimal(20,2)").alias("local_price_sum"),
              F.sum("usd_price").cast("decimal(20,2)").alias("usd_price_sum"), none_big.alias("price_usd_sum")),
        c.agg(F.lit("customers").alias("table_name"), F.count(F.lit(1)).alias("row_count"),
              F.countDistinct("customer_id").alias("distinct_ids"), none_dec.alias("local_price_sum"),
              none_dec.alias("usd_price_sum"), none_big.alias("price_usd_sum")),
        p.agg(F.lit("products").alias("table_name"), F.count(F.lit(1)).alias("row_count"),
              F.countDistinct("product_id").alias("distinct_ids"), none_dec.alias("local_price_sum"),
              none_dec.alias("usd_price_sum"), F.sum("price_USD").cast("bigint").alias("price_usd_sum")),
    ])


def _beside(spark, target, location, quarantine: DataFrame) -> dict:
    """How to keep the quarantined rows: in the dataset's own commit, or for a database in a folder, written first."""
    if isinstance(target, ParquetTarget):
        return {"beside": {"quarantine": quarantine}}
    quarantine.write.parquet(f"{location or new_work_dir(spark, 'database_quarantine')}/quarantine")
    return {}


def database_overwrite(spark: SparkSession, folder: str, location: str | None = None, target=None) -> DataFrame:
    """Database path: replace each keyed table's rows in full; report the tables as read back.

    ``target`` is a :class:`~sheetflow.sinks.jdbc.JdbcTarget` for a database,
    or by default a Parquet-backed keyed target at ``location`` (a fresh
    folder under the shared root when not given).
    """
    target = target or ParquetTarget(spark, location or new_work_dir(spark, "database"))
    sources, quarantine, cached = database_sources(read_exports(spark, folder, _SALES), withhold_repeats=True)
    try:
        # NULL and repeated keys were withheld.
        target.overwrite(sources, keys_checked=True, **_beside(spark, target, location, quarantine))
    finally:
        for df in cached:
            df.unpersist()
    return database_stats(target)


def database_sync(spark: SparkSession, folder: str, location: str | None = None, target=None) -> DataFrame:
    """Keyed-sync database path: sync the three keyed tables in one commit; report per-table counts.

    With the default Parquet-backed target, the customers table starts as
    ``target_customers`` of ``folder``; the orders and products tables are
    created. A :class:`~sheetflow.sinks.jdbc.JdbcTarget` syncs into the
    database's tables as they are, in one transaction.
    """
    target = target or ParquetTarget(spark, location or new_work_dir(spark, "database"))
    if isinstance(target, ParquetTarget) and "customers" not in target.definitions():
        from sheetflow.operators.checks import ColumnDef, TableDefinition

        published = TableDefinition(
            "customers", CUSTOMERS_DB.columns + (ColumnDef("crm_segment"),), CUSTOMERS_DB.primary_key
        )
        target.adopt(published, table_path(folder, "target_customers"))
    sources, quarantine, cached = database_sources(read_exports(spark, folder, _SALES), withhold_repeats=False)
    try:
        # The dense index is unique by construction.
        counts = target.sync(sources, unique={"orders"}, **_beside(spark, target, location, quarantine))
    finally:
        for df in cached:
            df.unpersist()
    rows = [(name, counts[name]["deleted"], counts[name]["upserted"]) for name in ("orders", "customers", "products")]
    return spark.createDataFrame(rows, "table_name string, deleted bigint, upserted bigint")


DATABASE_OVERWRITE_SQL = r"""
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     s AS (SELECT DISTINCT * FROM order_status),
     om AS (SELECT o.id AS order_id, o.customer_id, o.product_id,
                   TRY_CAST(regexp_extract(o.local_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DECIMAL(10,2)) AS local_price,
                   TRY_CAST(regexp_extract(o.usd_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DECIMAL(10,2)) AS usd_price
            FROM o LEFT JOIN s ON o.id = s.order_id),
     cm AS (SELECT c.id AS customer_id
            FROM (SELECT DISTINCT * FROM shop_customers) c
            LEFT JOIN (SELECT DISTINCT * FROM geo_lookup) g ON c.country_code = g.country),
     pm AS (SELECT product_id, TRY_CAST(regexp_extract(price_USD, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS price_USD
            FROM (SELECT DISTINCT * FROM shop_products)),
     op AS (SELECT * FROM om WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL),
     cp AS (SELECT customer_id FROM cm WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) = 1),
     pp AS (SELECT product_id, min(price_USD) AS price_USD FROM pm WHERE product_id IS NOT NULL
            GROUP BY product_id HAVING count(*) = 1)
SELECT 'orders' AS table_name, count(*) AS row_count, count(*) AS distinct_ids,
       CAST(sum(local_price) AS DECIMAL(20,2)) AS local_price_sum, CAST(sum(usd_price) AS DECIMAL(20,2)) AS usd_price_sum,
       CAST(NULL AS BIGINT) AS price_usd_sum FROM op
UNION ALL
SELECT 'customers', count(*), count(DISTINCT customer_id), NULL, NULL, NULL FROM cp
UNION ALL
SELECT 'products', count(*), count(DISTINCT product_id), NULL, NULL, CAST(sum(price_USD) AS BIGINT) FROM pp
"""

DATABASE_SYNC_SQL = r"""
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     s AS (SELECT DISTINCT * FROM order_status),
     om AS (SELECT o.id AS order_id, o.customer_id, o.product_id FROM o LEFT JOIN s ON o.id = s.order_id),
     cm AS (SELECT c.id AS customer_id
            FROM (SELECT DISTINCT * FROM shop_customers) c
            LEFT JOIN (SELECT DISTINCT * FROM geo_lookup) g ON c.country_code = g.country)
SELECT 'orders' AS table_name, CAST(0 AS BIGINT) AS deleted, count(*) AS upserted FROM om
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
UNION ALL
SELECT 'customers',
       (SELECT count(*) FROM target_customers t
        WHERE NOT EXISTS (SELECT 1 FROM cm WHERE cm.customer_id = t.customer_id)),
       count(*) FROM cm WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'products', 0, count(*) FROM (SELECT DISTINCT * FROM shop_products) WHERE product_id IS NOT NULL
"""
