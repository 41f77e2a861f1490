"""Sales reports for the dashboards, straight from the exports.

Each order, customer and product counts once, by its last exported row, although exports repeat rows
and an order can have several status rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetflow.functions.casts import decimal_from_text
from sheetflow.operators.latest import last_per_key
from sheetflow.session import new_work_dir
from sheetflow.sinks.dataset import DatasetStore
from sheetflow.sources.exports import read_table, read_with_position

_TIME = r"(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_ISO_DATE = rf"^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}){_TIME}\z"
_US_DATE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"


def date_from_text(name: str) -> Column:
    """The date of ``YYYY-MM-DD``, the same with a time, or ``MM/DD/YYYY``; NULL for all else."""
    american = F.when(F.rlike(name, F.lit(_US_DATE)), F.regexp_replace(name, _US_DATE, "$3-$1-$2"))
    return F.coalesce(american, F.regexp_extract(name, _ISO_DATE, 1)).try_cast("date")


def _last(spark: SparkSession, folder: str, table: str, key: str, columns: list[str]) -> DataFrame:
    rows = read_with_position(spark, folder, table).select(key, *columns, "_file", "_row")
    return last_per_key(rows, [key], ["_file", "_row"], [key, *columns])


def customer_regions(spark: SparkSession, folder: str) -> DataFrame:
    """``customer_id, region`` of every customer whose country has a region."""
    regions = read_table(spark, folder, "geo_lookup").groupBy("country").agg(F.min("region").alias("region"))
    customers = _last(spark, folder, "shop_customers", "id", ["country_code"])
    known = customers.join(regions, customers["country_code"] == regions["country"])
    return known.select(F.col("id").alias("customer_id"), "region")


def sales_report_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and refunded orders by month, customer region and product category."""
    orders = _last(spark, folder, "shop_orders", "id", ["customer_id", "product_id", "purchase_ts", "usd_price"])
    refunds = read_table(spark, folder, "order_status").where("refund_ts IS NOT NULL")
    refunds = refunds.select(F.col("order_id").alias("id"), F.lit(1).alias("refunded")).distinct()
    products = _last(spark, folder, "shop_products", "product_id", ["category"])
    facts = (orders.join(refunds, "id", "left")
             .join(customer_regions(spark, folder), "customer_id", "left")
             .join(products, "product_id", "left"))
    return facts.groupBy(F.date_format(date_from_text("purchase_ts"), "yyyy-MM").alias("month"), "region", "category").agg(
        F.count("*").alias("orders"), F.sum(decimal_from_text("usd_price")).alias("revenue"),
        F.count("refunded").alias("refunded_orders"))


def fulfilment_times(spark: SparkSession, folder: str) -> DataFrame:
    """Days to ship and to deliver, and refunds, by shipping month and customer region.

    A time that lacks a date or would be negative is left out of the means and the percentile.
    """
    status = read_table(spark, folder, "order_status").distinct()
    shipped = status.select(
        "order_id", F.col("refund_ts").isNotNull().cast("int").alias("refunded"),
        *[date_from_text(f"{x}_ts").alias(x) for x in ("purchase", "ship", "delivery")]).where("ship IS NOT NULL")
    orders = _last(spark, folder, "shop_orders", "id", ["customer_id"])
    facts = shipped.join(orders, shipped["order_id"] == orders["id"]).join(customer_regions(spark, folder), "customer_id", "left")
    days = lambda end, start: F.when(F.datediff(end, start) >= 0, F.datediff(end, start))
    facts = facts.withColumns({"to_ship": days("ship", "purchase"), "to_deliver": days("delivery", "ship")})
    return facts.groupBy(F.date_format("ship", "yyyy-MM").alias("month"), "region").agg(
        F.count("*").alias("shipments"), F.sum("refunded").alias("refunded"),
        F.avg("to_ship").alias("days_to_ship"), F.avg("to_deliver").alias("days_to_deliver"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY to_deliver)").cast("int").alias("p90_days_to_deliver"))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first month come back in later months, and what they spend."""
    orders = _last(spark, folder, "shop_orders", "id", ["customer_id", "purchase_ts", "usd_price"])
    dated = orders.withColumn("month", F.trunc(date_from_text("purchase_ts"), "month")).where("customer_id IS NOT NULL AND month IS NOT NULL")
    # One row for each customer and month, so the window stays small for a customer with very many orders.
    active = dated.groupBy("customer_id", "month").agg(F.sum(decimal_from_text("usd_price")).alias("revenue"))
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    cohorts = active.groupBy("cohort", since.alias("months_since")).agg(
        F.count("*").alias("customers"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return cohorts.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since", size.alias("cohort_size"), "customers", "revenue")


def _date_sql(text: str) -> str:
    return rf"""try_cast(CASE
      WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') THEN left({text}, 10)
      WHEN regexp_full_match({text}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN {text}[7:10] || '-' || {text}[1:2] || '-' || {text}[4:5]
    END AS DATE)"""


#: The last exported row of each order, customer and product, with what the reports need.
_LAST_ROWS_SQL = rf"""
WITH o AS (
  SELECT id, customer_id, product_id, {_date_sql("purchase_ts")} AS day,
         try_cast(regexp_extract(usd_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DECIMAL(10,2)) AS usd
  FROM (SELECT *, row_number() OVER () AS n FROM shop_orders) QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC) = 1),
c AS (
  SELECT id, (SELECT min(region) FROM geo_lookup g WHERE g.country = country_code) AS region
  FROM (SELECT *, row_number() OVER () AS n FROM shop_customers) QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC) = 1),
p AS (
  SELECT product_id, category
  FROM (SELECT *, row_number() OVER () AS n FROM shop_products) QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n DESC) = 1)
"""

SALES_REPORT_MONTHLY_SQL = _LAST_ROWS_SQL + """
SELECT strftime(day, '%Y-%m') AS month, region, category, count(*) AS orders, sum(usd) AS revenue,
       count(*) FILTER (WHERE o.id IN (SELECT order_id FROM order_status WHERE refund_ts IS NOT NULL AND order_id IS NOT NULL)) AS refunded_orders
FROM o LEFT JOIN c ON o.customer_id = c.id LEFT JOIN p ON o.product_id = p.product_id
GROUP BY ALL
"""

FULFILMENT_TIMES_SQL = _LAST_ROWS_SQL + f""",
s AS (SELECT order_id, refund_ts, {_date_sql("purchase_ts")} AS bought, {_date_sql("ship_ts")} AS shipped,
             {_date_sql("delivery_ts")} AS arrived
      FROM (SELECT DISTINCT * FROM order_status))
SELECT strftime(shipped, '%Y-%m') AS month, region, count(*) AS shipments, count(refund_ts) AS refunded,
       avg(shipped - bought) FILTER (WHERE shipped >= bought) AS days_to_ship,
       avg(arrived - shipped) FILTER (WHERE arrived >= shipped) AS days_to_deliver,
       quantile_disc(arrived - shipped, 0.9) FILTER (WHERE arrived >= shipped) AS p90_days_to_deliver
FROM s JOIN o ON s.order_id = o.id LEFT JOIN c ON o.customer_id = c.id
WHERE shipped IS NOT NULL
GROUP BY ALL
"""

CUSTOMER_COHORTS_SQL = _LAST_ROWS_SQL + """,
d AS (SELECT customer_id, date_trunc('month', day) AS month, usd, min(date_trunc('month', day)) OVER (PARTITION BY customer_id) AS cohort
      FROM o WHERE customer_id IS NOT NULL AND day IS NOT NULL)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, month) AS months_since,
       (SELECT count(DISTINCT customer_id) FROM d x WHERE x.cohort = d.cohort) AS cohort_size,
       count(DISTINCT customer_id) AS customers, sum(usd) AS revenue
FROM d GROUP BY cohort, month
"""


#: Size of the quantile sketches of prices: about a third of a point of rank is their usual error.
SKETCH_SIZE = 1000
PERCENTILES = (5, 25, 50, 75, 95, 99)


def price_summaries(orders: DataFrame) -> DataFrame:
    """One row for each month of ``month, price``: count, extremes and a quantile sketch of the prices in cents."""
    cents = (F.col("price") * 100).cast("long")
    return orders.where("price is not null").groupBy("month").agg(
        F.count("*").alias("orders"), F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.kll_sketch_agg_bigint(cents, SKETCH_SIZE).alias("prices"))


def add_price_summaries(store: DatasetStore, summaries: DataFrame) -> None:
    """Store monthly summaries, each in place of an earlier one of its month; all other months stay."""
    if store.has_table("price_summaries"):
        months = summaries.select(F.col("month").alias("_new"))
        held = store.read("price_summaries")
        summaries = held.join(F.broadcast(months), F.col("month").eqNullSafe(F.col("_new")), "left_anti").unionByName(summaries)
    store.publish({"price_summaries": summaries.coalesce(1)}, keep=True)


def price_distribution(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """How order values are distributed by month, by year and overall.

    Orders are summarised once, by month. The summaries are stored at ``location``, and every period,
    also of months that other runs added, is merged from them. Orders without a month count overall only.
    """
    orders = _last(spark, folder, "shop_orders", "id", ["purchase_ts", "usd_price"])
    priced = orders.select(F.date_format(date_from_text("purchase_ts"), "yyyy-MM").alias("month"), decimal_from_text("usd_price").alias("price"))
    store = DatasetStore(spark, location or new_work_dir(spark, "price_summaries"))
    add_price_summaries(store, price_summaries(priced))
    periods = F.array_compact(F.array("month", F.substring("month", 1, 4), F.lit("all")))
    merged = store.read("price_summaries").withColumn("period", F.explode(periods)).groupBy("period").agg(
        F.sum("orders").alias("orders"), F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"),
        F.kll_merge_agg_bigint("prices").alias("prices"))
    price = lambda p: (F.kll_sketch_get_quantile_bigint("prices", F.lit(p / 100)) / F.lit(100)).cast("decimal(10,2)").alias(f"p{p:02d}")
    return merged.select("period", "orders", "min_price", *map(price, PERCENTILES), "max_price")
