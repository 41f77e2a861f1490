"""Values that once stopped a job or changed on the way: far exponents, the null token, damaged workbooks."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from sheetflow.functions.casts import decimal_from_text
from sheetflow.operators.index import file_order
from sheetflow.operators.profile import column_profile
from sheetflow.sinks.csv import write_csv
from sheetflow.sources.csv import read_csv_text
from sheetflow.sources.xlsx import UnreadableWorkbook, number_text, read_rows


@pytest.mark.parametrize(("text", "value"), [
    ("1e-999999999", "0.00"), ("-5e-99999999999999999999", "0.00"), ("00123e-5", "0.00"), ("5e-3", "0.01"), ("4e-3", "0.00"),
    ("500e-5", "0.01"), ("1e3", "1000.00"), ("0.005", "0.01"), ("1e99", None),
])
def test_decimal_of_any_exponent(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(decimal_from_text("t")).first()[0]
    assert got == (value and Decimal(value))


def test_null_token_texts_survive_csv(spark, work):
    rows = [(1, "\\N"), (2, "\\\\N"), (3, ""), (4, None), (5, "N"), (6, "a\\N"), (7, "\\\\\\N")]
    write_csv(spark.createDataFrame(rows, "id int, t string"), f"{work}/csv")
    assert sorted((int(r.id), r.t) for r in read_csv_text(spark, f"{work}/csv").collect()) == rows


def test_empty_text_counts_as_a_value(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "t string")
    assert column_profile("x", df).first().approx_distinct == 3


def test_file_order_beyond_five_digits(spark):
    names = ["part-99999-u-c000.snappy.parquet", "part-100000-u-c000.snappy.parquet", "part-100000-u-c001.snappy.parquet"]
    df = spark.createDataFrame([(n,) for n in reversed(names)], "name string")
    assert [r.name for r in df.orderBy(*file_order("name")).collect()] == names


def test_whole_numbers_of_any_size_are_integers():
    assert number_text(1e21) == ("1000000000000000000000", "int")
    assert number_text(0.5) == ("0.5", "float")


def test_damaged_workbooks_are_unreadable_or_read(spark, small):
    """Any changed byte gives either rows or the one error that puts a file in quarantine."""
    files = spark.read.parquet(f"{small}/workbook_files.parquet").where("size_bytes > 1000").limit(3).collect()
    pick = random.Random(7)
    for content in (bytes(f.content) for f in files):
        for _ in range(300):
            at = pick.randrange(len(content))
            damaged = content[:at] + bytes([pick.randrange(256)]) + content[at + 1 :]
            try:
                read_rows(damaged)
            except UnreadableWorkbook:
                pass
