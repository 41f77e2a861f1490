"""Conversion jobs: show how each export text converts, and clean values before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.functions.casts import decimal_from_double, decimal_from_text, int_from_text, nan_to_null as _nan
from sheetflow.functions.casts import null_if_token
from sheetflow.operators.checks import conform
from sheetflow.plans.sales import PRODUCTS_DB
from sheetflow.sources.exports import read_table


def cast_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct price text of the order export (both price columns) with its decimal(10,2)."""
    orders = read_table(spark, folder, "shop_orders")
    texts = orders.select(F.explode(F.array("local_price", "usd_price")).alias("price_text")).distinct()
    return texts.select("price_text", decimal_from_text("price_text").alias("price"))


CAST_DECIMAL_SQL = r"""
SELECT price_text,
       TRY_CAST(regexp_extract(price_text, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DECIMAL(10,2)) AS price
FROM (SELECT local_price AS price_text FROM shop_orders UNION SELECT usd_price FROM shop_orders)
"""


def cast_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct ``price_USD`` text of the product export with its 32-bit int (or NULL)."""
    texts = read_table(spark, folder, "shop_products").select(F.col("price_USD").alias("price_text")).distinct()
    return texts.select("price_text", int_from_text("price_text").alias("price"))


CAST_INTEGER_SQL = r"""
SELECT price_text, TRY_CAST(regexp_extract(price_text, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS price
FROM (SELECT DISTINCT price_USD AS price_text FROM shop_products)
"""


def price_cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose price text is present but does not convert, per id, column and text."""
    orders = read_table(spark, folder, "shop_orders")
    pairs = F.array(
        F.struct(F.lit("local_price").alias("column_name"), F.col("local_price").alias("price_text")),
        F.struct(F.lit("usd_price").alias("column_name"), F.col("usd_price").alias("price_text")),
    )
    exploded = orders.select("id", F.explode(pairs).alias("p")).select("id", "p.column_name", "p.price_text")
    failed = exploded.filter(F.col("price_text").isNotNull() & decimal_from_text("price_text").isNull())
    return failed.distinct()


PRICE_CAST_FAILURES_SQL = r"""
SELECT DISTINCT id, column_name, price_text FROM (
  SELECT id, 'local_price' AS column_name, local_price AS price_text FROM shop_orders
  UNION ALL
  SELECT id, 'usd_price', usd_price FROM shop_orders)
WHERE price_text IS NOT NULL
  AND TRY_CAST(regexp_extract(price_text, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DECIMAL(10,2)) IS NULL
"""


def null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The customer export with spreadsheet null tokens turned into NULL; repeats kept."""
    customers = read_table(spark, folder, "shop_customers")
    return customers.select(*[null_if_token(c).alias(c) for c in customers.columns])


NULL_TOKENS_SQL = r"""
SELECT
  CASE WHEN id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE id END AS id,
  CASE WHEN marketing_channel IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE marketing_channel END AS marketing_channel,
  CASE WHEN account_creation_method IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE account_creation_method END AS account_creation_method,
  CASE WHEN created_on IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE created_on END AS created_on,
  CASE WHEN country_code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE country_code END AS country_code
FROM shop_customers
"""


def nan_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """The events table with every NaN ``value`` replaced by NULL; other columns unchanged."""
    events = read_table(spark, folder, "events")
    return events.select(*[_nan(c).alias(c) if c == "value" else F.col(c) for c in events.columns])


NAN_TO_NULL_SQL = r"""
SELECT event_id, ts, user_id, event_type, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, props
FROM events
"""


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The product export shaped by name to the database products definition."""
    return conform(read_table(spark, folder, "shop_products"), PRODUCTS_DB, by="name")


CONFORM_SCHEMA_SQL = r"""
SELECT product_id, product_name, category,
       TRY_CAST(regexp_extract(price_USD, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS price_USD
FROM shop_products
"""


def float_to_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Order total prices (double) as decimal(10,2), rounded from their shortest decimal text."""
    orders = read_table(spark, folder, "orders")
    return orders.select("o_orderkey", decimal_from_double("o_totalprice").alias("total_price"))


FLOAT_TO_DECIMAL_SQL = r"""
SELECT o_orderkey, TRY_CAST(CAST(o_totalprice AS VARCHAR) AS DECIMAL(10,2)) AS total_price FROM orders
"""
