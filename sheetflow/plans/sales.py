"""The sales star: orders, customers and products built from the raw exports.

Every input is first reduced to distinct rows (equal text in every column,
nulls equal) - before any drop or conversion, so two order rows that differ
only in a dropped column both survive and become identical output rows.

* orders    = distinct orders (minus their own purchase_ts) ⟕ distinct status rows
              on ``id = order_id``; fan-out is kept; both prices become decimal(10,2)
* customers = distinct customers ⟕ distinct country lookup on ``country_code = country``;
              the lookup's country is kept and ``country_code`` dropped
* products  = distinct products with ``price_USD`` as a 32-bit int

All three are lazy plans; nothing is ordered unless a writer asks for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetflow.functions.casts import decimal_from_text, int_from_text, null_if_token
from sheetflow.operators.checks import ColumnDef, TableDefinition
from sheetflow.operators.joins import left_join

ORDER_COLUMNS = [
    "order_id", "customer_id", "product_id", "currency", "local_price", "usd_price",
    "purchase_platform", "purchase_ts", "ship_ts", "delivery_ts", "refund_ts",
]
CUSTOMER_COLUMNS = [
    "customer_id", "marketing_channel", "account_creation_method", "created_on",
    "country", "region", "currency",
]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "specs", "price_USD"]

# --- declared definitions ---------------------------------------------------------------

_V = 255  # text limit of the extract's varchar columns


def _text(name, nullable=True, limit=_V):
    return ColumnDef(name, "string", nullable, limit)


#: The extract's tables: required ids and a 255-character limit on every text column.
ORDERS_EXTRACT = TableDefinition(
    "orders",
    (
        _text("order_id", False), _text("customer_id", False), _text("product_id", False),
        _text("currency"), ColumnDef("local_price", "decimal(10,2)"), ColumnDef("usd_price", "decimal(10,2)"),
        _text("purchase_platform"), _text("purchase_ts"), _text("ship_ts"), _text("delivery_ts"),
        _text("refund_ts"),
    ),
)
CUSTOMERS_EXTRACT = TableDefinition(
    "customers",
    (_text("customer_id", False),) + tuple(_text(c) for c in CUSTOMER_COLUMNS[1:]),
)
PRODUCTS_EXTRACT = TableDefinition(
    "products",
    (
        _text("product_id", False), _text("product_name"), _text("category"), _text("specs"),
        ColumnDef("price_USD", "int"),
    ),
)

#: The database's tables: keyed, text without a length limit, products without specs.
ORDERS_DB = TableDefinition(
    "orders",
    (ColumnDef("index", "bigint", False),)
    + tuple(ColumnDef(c.name, c.type, c.nullable) for c in ORDERS_EXTRACT.columns),
    primary_key=("index",),
)
CUSTOMERS_DB = TableDefinition(
    "customers",
    tuple(ColumnDef(c.name, c.type, c.nullable) for c in CUSTOMERS_EXTRACT.columns),
    primary_key=("customer_id",),
)
PRODUCTS_DB = TableDefinition(
    "products",
    tuple(ColumnDef(c.name, c.type, c.nullable) for c in PRODUCTS_EXTRACT.columns if c.name != "specs"),
    primary_key=("product_id",),
)

# --- models -----------------------------------------------------------------------------


def order_rows(orders: DataFrame, status: DataFrame) -> DataFrame:
    """Distinct orders ⟕ distinct status rows, prices still text.

    Returns ``ORDER_COLUMNS`` with the two prices as text. Orders are keyed by
    order id, which is not skewed; status fan-out stays as extra rows.
    """
    return with_status(orders.dropDuplicates(), status.dropDuplicates())


def with_status(orders: DataFrame, status: DataFrame) -> DataFrame:
    """As :func:`order_rows`, for inputs that hold no row twice."""
    o = orders.drop("purchase_ts")
    joined = left_join(o, status, "id", "order_id", drop="right").withColumnRenamed("id", "order_id")
    return joined.select(*ORDER_COLUMNS)


def price_columns(rows: DataFrame, keep_text: bool = False) -> DataFrame:
    """Convert ``local_price`` and ``usd_price`` to decimal(10,2); optionally keep the text."""
    extra = []
    if keep_text:
        extra = [F.col("local_price").alias("local_price_text"), F.col("usd_price").alias("usd_price_text")]
    out = [
        decimal_from_text(c).alias(c) if c in ("local_price", "usd_price") else F.col(c)
        for c in ORDER_COLUMNS
    ]
    return rows.select(*out, *extra)


def build_orders(orders: DataFrame, status: DataFrame, keep_text: bool = False) -> DataFrame:
    """The orders table: every order with each of its fulfilment rows, prices as decimals."""
    return price_columns(order_rows(orders, status), keep_text)


def build_customers(
    customers: DataFrame,
    geo: DataFrame,
    null_tokens: bool = False,
    null_safe: bool = False,
) -> DataFrame:
    """The customers table, enriched with country, region and currency from the lookup.

    ``null_tokens`` turns spreadsheet null tokens into NULL in both inputs
    before deduplication; ``null_safe`` lets a NULL code match a NULL lookup
    country. Both are off by default: ``NA`` is a real country and region.
    """
    if null_tokens:
        customers = customers.select(*[null_if_token(c).alias(c) for c in customers.columns])
        geo = geo.select(*[null_if_token(c).alias(c) for c in geo.columns])
    c = customers.dropDuplicates()
    g = geo.dropDuplicates()
    joined = left_join(c, g, "country_code", "country", null_safe=null_safe, drop="left")
    return joined.withColumnRenamed("id", "customer_id").select(*CUSTOMER_COLUMNS)


def build_products(products: DataFrame, keep_text: bool = False) -> DataFrame:
    """The products table: distinct rows, ``price_USD`` as a 32-bit int."""
    d = products.dropDuplicates()
    extra = [F.col("price_USD").alias("price_USD_text")] if keep_text else []
    return d.select(
        "product_id", "product_name", "category", "specs",
        int_from_text("price_USD").alias("price_USD"), *extra,
    )
