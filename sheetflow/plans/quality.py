"""Data-quality jobs over the exports and the sales tables: integrity, rules, keys, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.operators.checks import broken_rules, key_violations, violation_counts
from sheetflow.operators.latest import last_per_key
from sheetflow.operators.profile import column_profile, duplicate_profile, table_shape, union_all
from sheetflow.plans.sales import (
    CUSTOMERS_EXTRACT, ORDER_COLUMNS, ORDERS_EXTRACT, PRODUCTS_EXTRACT,
    build_customers, build_orders, build_products,
)
from sheetflow.sources.exports import EXPORT_COLUMNS, read_exports, read_table, read_with_position


def orphan_order_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders whose customer or product is NULL or unknown to its export."""
    orders = read_table(spark, folder, "shop_orders").select("id", "customer_id", "product_id").distinct()
    customers = (
        read_table(spark, folder, "shop_customers").select(F.col("id").alias("_cid")).distinct()
    ).withColumn("_c", F.lit(True))
    products = (
        read_table(spark, folder, "shop_products").select(F.col("product_id").alias("_pid")).distinct()
    ).withColumn("_p", F.lit(True))
    j = orders.join(customers, orders["customer_id"] == customers["_cid"], "left").join(
        products, orders["product_id"] == products["_pid"], "left"
    )
    return j.select(
        F.col("id").alias("order_id"), "customer_id", "product_id",
        F.col("_c").isNull().alias("missing_customer"), F.col("_p").isNull().alias("missing_product"),
    ).filter("missing_customer OR missing_product")


ORPHAN_ORDER_REFS_SQL = r"""
SELECT o.id AS order_id, o.customer_id, o.product_id,
       c.id IS NULL AS missing_customer, p.product_id IS NULL AS missing_product
FROM (SELECT DISTINCT id, customer_id, product_id FROM shop_orders) o
LEFT JOIN (SELECT DISTINCT id FROM shop_customers) c ON o.customer_id = c.id
LEFT JOIN (SELECT DISTINCT product_id FROM shop_products) p ON o.product_id = p.product_id
WHERE c.id IS NULL OR p.product_id IS NULL
"""


def status_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids with two or more distinct status rows, and how many rows they give the orders table."""
    status = read_table(spark, folder, "order_status").dropDuplicates()
    per_status = (
        status.filter(F.col("order_id").isNotNull())
        .groupBy("order_id").agg(F.count(F.lit(1)).alias("status_rows"))
        .filter("status_rows > 1")
    )
    per_order = (
        read_table(spark, folder, "shop_orders").dropDuplicates()
        .groupBy(F.col("id").alias("order_id")).agg(F.count(F.lit(1)).alias("order_rows"))
    )
    return per_status.join(per_order, "order_id").select(
        "order_id", "status_rows", "order_rows", (F.col("status_rows") * F.col("order_rows")).alias("output_rows")
    )


STATUS_FANOUT_SQL = r"""
WITH s AS (SELECT order_id, count(*) AS status_rows FROM (SELECT DISTINCT * FROM order_status)
           WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1),
     o AS (SELECT id, count(*) AS order_rows FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY id)
SELECT s.order_id, s.status_rows, o.order_rows, s.status_rows * o.order_rows AS output_rows
FROM s JOIN o ON s.order_id = o.id
"""


def unmatched_country_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Customer country codes (NULL included) that match no lookup country, with their customers."""
    customers = read_table(spark, folder, "shop_customers")
    per_code = customers.groupBy("country_code").agg(F.countDistinct("id").alias("customers"))
    countries = read_table(spark, folder, "geo_lookup").select("country").distinct()
    return per_code.join(countries, per_code["country_code"] == countries["country"], "left_anti")


UNMATCHED_COUNTRY_CODES_SQL = r"""
SELECT country_code, count(DISTINCT id) AS customers
FROM shop_customers c
WHERE NOT EXISTS (SELECT 1 FROM geo_lookup g WHERE g.country = c.country_code)
GROUP BY country_code
"""


def last_row_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer id: its last row in export order (file path, then row in file)."""
    positioned = read_with_position(spark, folder, "shop_customers")
    return last_per_key(positioned, ["id"], ["_file", "_row"], EXPORT_COLUMNS["shop_customers"])


def orphan_status_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct status rows whose order id is NULL or names no exported order."""
    status = read_table(spark, folder, "order_status").dropDuplicates()
    ids = read_table(spark, folder, "shop_orders").select(F.col("id").alias("_id")).distinct()
    return status.join(ids, status["order_id"] == ids["_id"], "left_anti")


ORPHAN_STATUS_ROWS_SQL = r"""
SELECT * FROM (SELECT DISTINCT * FROM order_status) s
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = s.order_id)
"""


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the three sales tables breaking not-null, 255-character or number rules, counted."""
    ex = read_exports(spark, folder)
    orders = build_orders(ex["shop_orders"], ex["order_status"], keep_text=True)
    customers = build_customers(ex["shop_customers"], ex["geo_lookup"])
    products = build_products(ex["shop_products"], keep_text=True)
    return union_all([
        violation_counts(orders, "orders", ORDERS_EXTRACT,
                         {"local_price": "local_price_text", "usd_price": "usd_price_text"}),
        violation_counts(customers, "customers", CUSTOMERS_EXTRACT),
        violation_counts(products, "products", PRODUCTS_EXTRACT, {"price_USD": "price_USD_text"}),
    ])


def quarantine_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders rows the extract withholds, with every publishing rule each breaks."""
    orders = build_orders(read_table(spark, folder, "shop_orders"), read_table(spark, folder, "order_status"))
    tagged = orders.withColumn("reasons", broken_rules(ORDERS_EXTRACT, "{col}_null", "too_long"))
    return tagged.filter(F.size("reasons") > 0).select(*ORDER_COLUMNS, "reasons")


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Key values that are NULL or repeated in customers, products and the country lookup."""
    ex = read_exports(spark, folder, ["shop_customers", "geo_lookup", "shop_products"])
    customers = build_customers(ex["shop_customers"], ex["geo_lookup"])
    products = build_products(ex["shop_products"])
    geo = ex["geo_lookup"].dropDuplicates()

    def bad(df, key, name):
        return key_violations(df.select(F.col(key).alias("key_value")), ["key_value"], name)

    return union_all([
        bad(customers, "customer_id", "customers"),
        bad(products, "product_id", "products"),
        bad(geo, "country", "geo_lookup"),
    ])


SALES_EXPORTS = ["shop_orders", "order_status", "shop_customers", "geo_lookup", "shop_products"]


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Shape and column types of each export: one row per column."""
    ex = read_exports(spark, folder, SALES_EXPORTS)
    return union_all([table_shape(n, ex[n]) for n in SALES_EXPORTS])


def duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeats and conflicting ids of each export, before deduplication."""
    ex = read_exports(spark, folder, SALES_EXPORTS)
    return union_all([duplicate_profile(n, ex[n], ex[n].columns[0]) for n in SALES_EXPORTS])


def column_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Exact row and null counts and approximate distinct counts for every export column."""
    ex = read_exports(spark, folder, SALES_EXPORTS)
    return union_all([column_profile(n, ex[n]) for n in SALES_EXPORTS])


CHECK_CONSTRAINTS_SQL = r"""
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     s AS (SELECT DISTINCT * FROM order_status),
     om AS (SELECT o.id AS order_id, o.customer_id, o.product_id, o.currency,
                   o.local_price AS local_price_text, o.usd_price AS usd_price_text,
                   TRY_CAST(regexp_extract(o.local_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DECIMAL(10,2)) AS local_price,
                   TRY_CAST(regexp_extract(o.usd_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DECIMAL(10,2)) AS usd_price,
                   o.purchase_platform, s.purchase_ts, s.ship_ts, s.delivery_ts, s.refund_ts
            FROM o LEFT JOIN s ON o.id = s.order_id),
     cm AS (SELECT c.id AS customer_id, c.marketing_channel, c.account_creation_method, c.created_on,
                   g.country, g.region, g.currency
            FROM (SELECT DISTINCT * FROM shop_customers) c
            LEFT JOIN (SELECT DISTINCT * FROM geo_lookup) g ON c.country_code = g.country),
     pm AS (SELECT product_id, product_name, category, specs, price_USD AS price_USD_text,
                   TRY_CAST(regexp_extract(price_USD, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS price_USD
            FROM (SELECT DISTINCT * FROM shop_products))
, v AS (
SELECT 'orders' AS table_name, 'order_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM om
  UNION ALL SELECT 'orders' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM om
  UNION ALL SELECT 'orders' AS table_name, 'product_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE product_id IS NULL) AS violations FROM om
  UNION ALL SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM cm
  UNION ALL SELECT 'products' AS table_name, 'product_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE product_id IS NULL) AS violations FROM pm
  UNION ALL SELECT 'orders', 'order_id', 'max_length', count(*) FILTER (WHERE length(order_id) > 255) FROM om
  UNION ALL SELECT 'orders', 'customer_id', 'max_length', count(*) FILTER (WHERE length(customer_id) > 255) FROM om
  UNION ALL SELECT 'orders', 'product_id', 'max_length', count(*) FILTER (WHERE length(product_id) > 255) FROM om
  UNION ALL SELECT 'orders', 'currency', 'max_length', count(*) FILTER (WHERE length(currency) > 255) FROM om
  UNION ALL SELECT 'orders', 'purchase_platform', 'max_length', count(*) FILTER (WHERE length(purchase_platform) > 255) FROM om
  UNION ALL SELECT 'orders', 'purchase_ts', 'max_length', count(*) FILTER (WHERE length(purchase_ts) > 255) FROM om
  UNION ALL SELECT 'orders', 'ship_ts', 'max_length', count(*) FILTER (WHERE length(ship_ts) > 255) FROM om
  UNION ALL SELECT 'orders', 'delivery_ts', 'max_length', count(*) FILTER (WHERE length(delivery_ts) > 255) FROM om
  UNION ALL SELECT 'orders', 'refund_ts', 'max_length', count(*) FILTER (WHERE length(refund_ts) > 255) FROM om
  UNION ALL SELECT 'customers', 'customer_id', 'max_length', count(*) FILTER (WHERE length(customer_id) > 255) FROM cm
  UNION ALL SELECT 'customers', 'marketing_channel', 'max_length', count(*) FILTER (WHERE length(marketing_channel) > 255) FROM cm
  UNION ALL SELECT 'customers', 'account_creation_method', 'max_length', count(*) FILTER (WHERE length(account_creation_method) > 255) FROM cm
  UNION ALL SELECT 'customers', 'created_on', 'max_length', count(*) FILTER (WHERE length(created_on) > 255) FROM cm
  UNION ALL SELECT 'customers', 'country', 'max_length', count(*) FILTER (WHERE length(country) > 255) FROM cm
  UNION ALL SELECT 'customers', 'region', 'max_length', count(*) FILTER (WHERE length(region) > 255) FROM cm
  UNION ALL SELECT 'customers', 'currency', 'max_length', count(*) FILTER (WHERE length(currency) > 255) FROM cm
  UNION ALL SELECT 'products', 'product_id', 'max_length', count(*) FILTER (WHERE length(product_id) > 255) FROM pm
  UNION ALL SELECT 'products', 'product_name', 'max_length', count(*) FILTER (WHERE length(product_name) > 255) FROM pm
  UNION ALL SELECT 'products', 'category', 'max_length', count(*) FILTER (WHERE length(category) > 255) FROM pm
  UNION ALL SELECT 'products', 'specs', 'max_length', count(*) FILTER (WHERE length(specs) > 255) FROM pm
  UNION ALL SELECT 'orders', 'local_price', 'bad_number', count(*) FILTER (WHERE local_price_text IS NOT NULL AND local_price IS NULL) FROM om
  UNION ALL SELECT 'orders', 'usd_price', 'bad_number', count(*) FILTER (WHERE usd_price_text IS NOT NULL AND usd_price IS NULL) FROM om
  UNION ALL SELECT 'products', 'price_USD', 'bad_number', count(*) FILTER (WHERE price_USD_text IS NOT NULL AND price_USD IS NULL) FROM pm)
SELECT * FROM v WHERE violations > 0
"""


QUARANTINE_ORDERS_SQL = r"""
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     s AS (SELECT DISTINCT * FROM order_status),
     om AS (SELECT o.id AS order_id, o.customer_id, o.product_id, o.currency,
                   o.local_price AS local_price_text, o.usd_price AS usd_price_text,
                   TRY_CAST(regexp_extract(o.local_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DECIMAL(10,2)) AS local_price,
                   TRY_CAST(regexp_extract(o.usd_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DECIMAL(10,2)) AS usd_price,
                   o.purchase_platform, s.purchase_ts, s.ship_ts, s.delivery_ts, s.refund_ts
            FROM o LEFT JOIN s ON o.id = s.order_id),
     cm AS (SELECT c.id AS customer_id, c.marketing_channel, c.account_creation_method, c.created_on,
                   g.country, g.region, g.currency
            FROM (SELECT DISTINCT * FROM shop_customers) c
            LEFT JOIN (SELECT DISTINCT * FROM geo_lookup) g ON c.country_code = g.country),
     pm AS (SELECT product_id, product_name, category, specs, price_USD AS price_USD_text,
                   TRY_CAST(regexp_extract(price_USD, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS price_USD
            FROM (SELECT DISTINCT * FROM shop_products))
SELECT order_id, customer_id, product_id, currency, local_price, usd_price, purchase_platform,
       purchase_ts, ship_ts, delivery_ts, refund_ts, reasons
FROM (SELECT *, list_filter([
         CASE WHEN order_id IS NULL THEN 'order_id_null' END,
         CASE WHEN customer_id IS NULL THEN 'customer_id_null' END,
         CASE WHEN product_id IS NULL THEN 'product_id_null' END,
         CASE WHEN length(order_id) > 255 OR length(customer_id) > 255 OR length(product_id) > 255
                OR length(currency) > 255 OR length(purchase_platform) > 255 OR length(purchase_ts) > 255
                OR length(ship_ts) > 255 OR length(delivery_ts) > 255 OR length(refund_ts) > 255
              THEN 'too_long' END], lambda x: x IS NOT NULL) AS reasons FROM om)
WHERE len(reasons) > 0
"""


CHECK_PRIMARY_KEY_SQL = r"""
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     s AS (SELECT DISTINCT * FROM order_status),
     om AS (SELECT o.id AS order_id, o.customer_id, o.product_id, o.currency,
                   o.local_price AS local_price_text, o.usd_price AS usd_price_text,
                   TRY_CAST(regexp_extract(o.local_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DECIMAL(10,2)) AS local_price,
                   TRY_CAST(regexp_extract(o.usd_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DECIMAL(10,2)) AS usd_price,
                   o.purchase_platform, s.purchase_ts, s.ship_ts, s.delivery_ts, s.refund_ts
            FROM o LEFT JOIN s ON o.id = s.order_id),
     cm AS (SELECT c.id AS customer_id, c.marketing_channel, c.account_creation_method, c.created_on,
                   g.country, g.region, g.currency
            FROM (SELECT DISTINCT * FROM shop_customers) c
            LEFT JOIN (SELECT DISTINCT * FROM geo_lookup) g ON c.country_code = g.country),
     pm AS (SELECT product_id, product_name, category, specs, price_USD AS price_USD_text,
                   TRY_CAST(regexp_extract(price_USD, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS price_USD
            FROM (SELECT DISTINCT * FROM shop_products))
SELECT 'customers' AS table_name, customer_id AS key_value, count(*) AS rows FROM cm
GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'products', product_id, count(*) FROM pm GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
UNION ALL
SELECT 'geo_lookup', country, count(*) FROM (SELECT DISTINCT * FROM geo_lookup)
GROUP BY country HAVING count(*) > 1 OR country IS NULL
"""


TABLE_PROFILE_SQL = r"""
WITH counts AS (
  SELECT 'shop_orders' AS t, count(*) AS n FROM shop_orders
  UNION ALL SELECT 'order_status' AS t, count(*) AS n FROM order_status
  UNION ALL SELECT 'shop_customers' AS t, count(*) AS n FROM shop_customers
  UNION ALL SELECT 'geo_lookup' AS t, count(*) AS n FROM geo_lookup
  UNION ALL SELECT 'shop_products' AS t, count(*) AS n FROM shop_products),
cols AS (SELECT table_name AS t, column_name, CAST(ordinal_position AS INTEGER) AS position,
                CASE WHEN data_type = 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type
         FROM information_schema.columns
         WHERE table_name IN ('shop_orders', 'order_status', 'shop_customers', 'geo_lookup', 'shop_products'))
SELECT cols.t AS table_name, column_name, position, data_type, counts.n AS row_count,
       CAST(count(*) OVER (PARTITION BY cols.t) AS INTEGER) AS column_count
FROM cols JOIN counts USING (t)
"""


DUPLICATE_SUMMARY_SQL = r"""
SELECT 'shop_orders' AS table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(v) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - sum(v) AS BIGINT) AS repeated_rows, count(k) AS distinct_ids,
       count(*) FILTER (WHERE k IS NOT NULL AND v > 1) AS conflicting_ids,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_ids
FROM (SELECT k, count(*) AS v, sum(n) AS n FROM (
        SELECT id AS k, count(*) AS n FROM shop_orders GROUP BY id, customer_id, product_id, purchase_ts, currency, local_price, usd_price, purchase_platform) GROUP BY k)
UNION ALL
SELECT 'order_status' AS table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(v) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - sum(v) AS BIGINT) AS repeated_rows, count(k) AS distinct_ids,
       count(*) FILTER (WHERE k IS NOT NULL AND v > 1) AS conflicting_ids,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_ids
FROM (SELECT k, count(*) AS v, sum(n) AS n FROM (
        SELECT order_id AS k, count(*) AS n FROM order_status GROUP BY order_id, purchase_ts, ship_ts, delivery_ts, refund_ts) GROUP BY k)
UNION ALL
SELECT 'shop_customers' AS table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(v) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - sum(v) AS BIGINT) AS repeated_rows, count(k) AS distinct_ids,
       count(*) FILTER (WHERE k IS NOT NULL AND v > 1) AS conflicting_ids,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_ids
FROM (SELECT k, count(*) AS v, sum(n) AS n FROM (
        SELECT id AS k, count(*) AS n FROM shop_customers GROUP BY id, marketing_channel, account_creation_method, created_on, country_code) GROUP BY k)
UNION ALL
SELECT 'geo_lookup' AS table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(v) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - sum(v) AS BIGINT) AS repeated_rows, count(k) AS distinct_ids,
       count(*) FILTER (WHERE k IS NOT NULL AND v > 1) AS conflicting_ids,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_ids
FROM (SELECT k, count(*) AS v, sum(n) AS n FROM (
        SELECT country AS k, count(*) AS n FROM geo_lookup GROUP BY country, region, currency) GROUP BY k)
UNION ALL
SELECT 'shop_products' AS table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(v) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - sum(v) AS BIGINT) AS repeated_rows, count(k) AS distinct_ids,
       count(*) FILTER (WHERE k IS NOT NULL AND v > 1) AS conflicting_ids,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_ids
FROM (SELECT k, count(*) AS v, sum(n) AS n FROM (
        SELECT product_id AS k, count(*) AS n FROM shop_products GROUP BY product_id, product_name, category, specs, price_USD) GROUP BY k)
"""
