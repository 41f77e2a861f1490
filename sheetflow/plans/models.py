"""Jobs that build the three sales tables from a folder of exports.

Each job takes ``(spark, folder)`` and returns a lazy DataFrame. The SQL
constants state the same result as plain SQL over the export tables; the
tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.operators.index import with_dense_index
from sheetflow.plans.sales import ORDER_COLUMNS, build_customers, build_orders, build_products
from sheetflow.sources.exports import read_table


def orders_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct order with each of its distinct fulfilment rows; prices as decimal(10,2)."""
    return build_orders(read_table(spark, folder, "shop_orders"), read_table(spark, folder, "order_status"))


ORDERS_MODEL_SQL = r"""
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     s AS (SELECT DISTINCT * FROM order_status)
SELECT o.id AS order_id, o.customer_id, o.product_id, o.currency,
       TRY_CAST(regexp_extract(o.local_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DECIMAL(10,2)) AS local_price,
       TRY_CAST(regexp_extract(o.usd_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DECIMAL(10,2)) AS usd_price,
       o.purchase_platform, s.purchase_ts, s.ship_ts, s.delivery_ts, s.refund_ts
FROM o LEFT JOIN s ON o.id = s.order_id
"""


def customers_model(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers with the lookup's country, region and currency; unknown codes give NULLs."""
    return build_customers(read_table(spark, folder, "shop_customers"), read_table(spark, folder, "geo_lookup"))


CUSTOMERS_MODEL_SQL = r"""
WITH c AS (SELECT DISTINCT * FROM shop_customers),
     g AS (SELECT DISTINCT * FROM geo_lookup)
SELECT c.id AS customer_id, c.marketing_channel, c.account_creation_method, c.created_on,
       g.country, g.region, g.currency
FROM c LEFT JOIN g ON c.country_code = g.country
"""


def customers_model_notebook(spark: SparkSession, folder: str) -> DataFrame:
    """Customers as a spreadsheet reader sees them: null tokens become NULL, and a NULL code matches a NULL country."""
    return build_customers(
        read_table(spark, folder, "shop_customers"),
        read_table(spark, folder, "geo_lookup"),
        null_tokens=True,
        null_safe=True,
    )



CUSTOMERS_MODEL_NOTEBOOK_SQL = r"""
WITH c AS (
  SELECT DISTINCT
    CASE WHEN id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE id END AS id,
    CASE WHEN marketing_channel IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE marketing_channel END AS marketing_channel,
    CASE WHEN account_creation_method IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE account_creation_method END AS account_creation_method,
    CASE WHEN created_on IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE created_on END AS created_on,
    CASE WHEN country_code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE country_code END AS country_code
  FROM shop_customers),
g AS (
  SELECT DISTINCT
    CASE WHEN country IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE country END AS country,
    CASE WHEN region IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE region END AS region,
    CASE WHEN currency IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE currency END AS currency
  FROM geo_lookup)
SELECT c.id AS customer_id, c.marketing_channel, c.account_creation_method, c.created_on,
       g.country, g.region, g.currency
FROM c LEFT JOIN g ON c.country_code IS NOT DISTINCT FROM g.country
"""


def products_model(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products with ``price_USD`` as a 32-bit int (strict integer text only)."""
    return build_products(read_table(spark, folder, "shop_products"))


PRODUCTS_MODEL_SQL = r"""
SELECT product_id, product_name, category, specs,
       TRY_CAST(regexp_extract(price_USD, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS price_USD
FROM (SELECT DISTINCT * FROM shop_products)
"""


#: The total order of the orders table: order id, then every other column, nulls first.
ORDERS_ORDER = ORDER_COLUMNS


def orders_indexed(spark: SparkSession, folder: str) -> DataFrame:
    """The orders table with ``index``, a dense 0-based surrogate key in a total row order."""
    return with_dense_index(orders_model(spark, folder), ORDERS_ORDER, "index")


ORDERS_INDEXED_SQL = r"""
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     s AS (SELECT DISTINCT * FROM order_status),
     m AS (
SELECT o.id AS order_id, o.customer_id, o.product_id, o.currency,
       TRY_CAST(regexp_extract(o.local_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DECIMAL(10,2)) AS local_price,
       TRY_CAST(regexp_extract(o.usd_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DECIMAL(10,2)) AS usd_price,
       o.purchase_platform, s.purchase_ts, s.ship_ts, s.delivery_ts, s.refund_ts
FROM o LEFT JOIN s ON o.id = s.order_id)
SELECT row_number() OVER (ORDER BY order_id NULLS FIRST, customer_id NULLS FIRST, product_id NULLS FIRST,
         currency NULLS FIRST, local_price NULLS FIRST, usd_price NULLS FIRST, purchase_platform NULLS FIRST,
         purchase_ts NULLS FIRST, ship_ts NULLS FIRST, delivery_ts NULLS FIRST, refund_ts NULLS FIRST) - 1 AS index,
       *
FROM m
"""


def preview_head(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` orders rows in the indexed order (a top-k, planned as TakeOrderedAndProject)."""
    order = [F.col(c).asc_nulls_first() for c in ORDERS_ORDER]
    return orders_model(spark, folder).orderBy(*order).limit(n)


PREVIEW_HEAD_SQL = r"""
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     s AS (SELECT DISTINCT * FROM order_status),
     m AS (
SELECT o.id AS order_id, o.customer_id, o.product_id, o.currency,
       TRY_CAST(regexp_extract(o.local_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DECIMAL(10,2)) AS local_price,
       TRY_CAST(regexp_extract(o.usd_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DECIMAL(10,2)) AS usd_price,
       o.purchase_platform, s.purchase_ts, s.ship_ts, s.delivery_ts, s.refund_ts
FROM o LEFT JOIN s ON o.id = s.order_id)
SELECT * FROM m
ORDER BY order_id NULLS FIRST, customer_id NULLS FIRST, product_id NULLS FIRST,
         currency NULLS FIRST, local_price NULLS FIRST, usd_price NULLS FIRST, purchase_platform NULLS FIRST,
         purchase_ts NULLS FIRST, ship_ts NULLS FIRST, delivery_ts NULLS FIRST, refund_ts NULLS FIRST
LIMIT 5
"""
