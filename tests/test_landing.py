"""The landing path on real files, with expected rows written by hand; all values are made up for the tests."""

import os
from decimal import Decimal

from sheetflow.plans import landing
from sheetflow.plans.workbooks import EXPORT_HEADERS
from tests.xlsx_builder import workbook


def book(kind, *rows, header=None):
    """A workbook whose cells are ``None``, inline texts, or cells of the builder."""
    cells = [[("is", c) for c in header or EXPORT_HEADERS[kind]], *rows]
    typed = lambda row: {i: ("is", c) if isinstance(c, str) else c for i, c in enumerate(row) if c is not None}
    return workbook([(kind, [(n, typed(row)) for n, row in enumerate(cells, 1)])])


def put(path, content):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(content)


def staged(work, kind, path):
    return f"{work}/staging/export_kind={kind}/source_path={path.replace('/', '%2F')}/part-0.csv"


def test_sales_from_landing(spark, work):
    folder = f"{work}/landing"
    order = ["1", "10", "100", None, "EUR", ("n", "1.50"), ("n", "2.005"), "web, \"app\"\nnew"]
    put(f"{folder}/day 1/Orders [a].xlsx", book("Orders", order, order, ["2", None, "100", None, "EUR", None, None, None]))
    put(f"{folder}/day 1/Status.xlsx", book("Order_Status", ["1", ("d", "45000.5"), None, None, None]))
    put(f"{folder}/day 1/Customers.xlsx", book("Customers", ["10", "x", "y", "2020-01-01", "DE"]))
    put(f"{folder}/day 1/Products.xlsx", book("Products", ["100", "Mouse", None, "big\n\"red\"", ("n", "49")]))
    put(f"{folder}/day 2/Orders.xlsx", book("Orders", ["9", "9", "9"]))
    put(f"{folder}/day 2/Broken.xlsx", b"PK no archive")
    put(f"{folder}/day 2/Empty.xlsx", b"")
    put(f"{folder}/day 2/Other.xlsx", book("Products", ["7"], header=["product_id"]))
    # An earlier run staged the second orders file with other rows, and a file whose workbook is gone since.
    header = ",".join(EXPORT_HEADERS["Orders"])
    put(staged(work, "Orders", "day 2/Orders.xlsx"), f"{header}\n3,10,100,,USD,1e1,,\n".encode())
    put(staged(work, "Customers", "gone.xlsx"), b'"id",marketing_channel,account_creation_method,created_on,country_code\n11,"a ""b""",,,\n')
    put(staged(work, "Products", "bad.xlsx"), b"id,name\n1,2\n")

    want = {("orders", 2, 2, Decimal("11.50"), Decimal("2.01"), None), ("customers", 2, 2, None, None, None), ("products", 1, 1, None, None, 49)}
    for _ in range(2):
        assert {tuple(r) for r in landing.sales_from_landing(spark, folder, work).collect()} == want
    unusable = {(r.source_path, r.reason) for r in spark.read.parquet(f"{work}/quarantine").collect()}
    assert unusable == {("day 2/Broken.xlsx", "unreadable"), ("day 2/Empty.xlsx", "unreadable"),
                        ("day 2/Other.xlsx", "header_mismatch"), ("bad.xlsx", "header_mismatch")}
    orders = landing.DatasetStore(spark, f"{work}/extract").read("orders").where("order_id = '1'").collect()
    assert [(r.purchase_platform, r.purchase_ts) for r in orders] == [("web, \"app\"\nnew", "2023-03-15 12:00:00")]
    files = [f for _, _, names in os.walk(f"{work}/staging") for f in names if f.endswith((".csv", ".txt"))]
    assert len(files) == 7


def test_nothing_landed(spark, work):
    os.makedirs(f"{work}/landing")
    assert {r.row_count for r in landing.sales_from_landing(spark, f"{work}/landing", work).collect()} == {0}


def test_compare_staged(spark):
    rows = [["a", "x", ("n", "1.50")], ["a", "x", ("n", "1.50")], ["b", "", None], [" c "], ["d"]]
    books = [("same", book("Geo_lookup", *rows)), ("off", book("Geo_lookup", *rows)), ("bad", b"no archive")]
    csv = "country,region,currency\n"
    staged_csv = [("same", "Geo_lookup", csv + 'd,,\n" c ",,\nb,,\na,x,1.5\na,x,1.5\n'), ("off", "Geo_lookup", csv + "a,x,1.5\nb\nb\nc,,\n"),
                  ("bad", "Geo_lookup", csv + "1,2,3\n"), ("gone", "Orders", "id\n"), ("blank", "Orders", None)]
    found = landing.compare_staged(spark.createDataFrame(staged_csv, "source_path string, export_kind string, content string"),
                                   spark.createDataFrame([(p, bytearray(c)) for p, c in books], "path string, content binary"))
    assert {r.source_path: tuple(r)[2:] for r in found.collect()} == {
        "same": (5, 5, 0, 0), "off": (5, 4, 3, 2), "bad": (None, 1, None, None), "gone": (None, 0, None, None), "blank": (None, 0, None, None)}


def test_differences_add_up(spark, data_root):
    rows = landing.staged_csv_matches_export(spark, os.path.join(data_root, "sf0.1")).collect()
    known = [r for r in rows if r.workbook_rows is not None]
    assert len(rows) == 99 and sum(r.missing_rows > 0 for r in known) > 5
    assert all(r.workbook_rows - r.missing_rows == r.csv_rows - r.extra_rows for r in known)


def test_staged_files_are_parsed_once(spark, work):
    """The exports come from a table of parsed records, so they still read after a staged file changes."""
    path = staged(work, "Geo_lookup", "a.xlsx")
    put(path, b"country,region,currency\nDE,EMEA,EUR\n")
    exports, unusable = landing.staged_exports(spark, f"{work}/staging")
    put(path, b"country,region,currency\nFR,EMEA,EUR\nUS,NA,USD\n")
    assert [tuple(r) for r in exports["geo_lookup"].collect()] == [("DE", "EMEA", "EUR")] and unusable.count() == 0
