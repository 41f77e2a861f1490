from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sheetflow.functions.casts import decimal_from_text, int_from_text, null_if_token
from sheetflow.plans import conversions as conv
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job, sql",
    [
        (conv.cast_decimal, conv.CAST_DECIMAL_SQL),
        (conv.cast_integer, conv.CAST_INTEGER_SQL),
        (conv.price_cast_failures, conv.PRICE_CAST_FAILURES_SQL),
        (conv.null_tokens, conv.NULL_TOKENS_SQL),
        (conv.nan_to_null, conv.NAN_TO_NULL_SQL),
        (conv.conform_schema, conv.CONFORM_SCHEMA_SQL),
        (conv.float_to_decimal, conv.FLOAT_TO_DECIMAL_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_job_matches_sql(spark, medium, job, sql):
    assert_same(job(spark, medium), medium, sql)


# made-up price texts covering each rule of the conversion
DECIMAL_CASES = [
    ("2.675", Decimal("2.68")),
    ("-0.005", Decimal("-0.01")),
    (" 12.5 ", Decimal("12.50")),
    ("1e3", Decimal("1000.00")),
    ("99999999.994", Decimal("99999999.99")),
    ("99999999.995", None),
    ("1,234.50", None),
    ("$5", None),
    ("1_000", None),
    ("abc", None),
    ("NaN", None),
    ("", None),
    (None, None),
    ("١٢", None),  # digits of another script are not number text
]


def test_decimal_rule(spark):
    df = spark.createDataFrame([(t,) for t, _ in DECIMAL_CASES], "t string")
    got = [r[0] for r in df.select(decimal_from_text("t")).collect()]
    assert got == [e for _, e in DECIMAL_CASES]


def test_decimal_rule_ignores_ansi_setting(spark):
    df = spark.createDataFrame([("n/a",), ("1e3",)], "t string")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        assert [r[0] for r in df.select(decimal_from_text("t")).collect()] == [None, Decimal("1000.00")]
    spark.conf.unset("spark.sql.ansi.enabled")


# made-up dollar texts
INT_CASES = [
    ("12.5", None), ("12.0", None), ("free", None), ("2147483648", None), (" 49 ", 49),
    ("1,299", None), ("-5", -5), ("NULL", None), ("", None), ("2147483647", 2147483647),
    ("-2147483648", -2147483648), (None, None),
]


def test_integer_rule(spark):
    df = spark.createDataFrame([(t,) for t, _ in INT_CASES], "t string")
    assert [r[0] for r in df.select(int_from_text("t")).collect()] == [e for _, e in INT_CASES]


def test_null_tokens_exact_and_idempotent(spark):
    vals = ["NA", " NA", "na", "Null", "NULL", "", "#N/A", "x", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    once = df.select(null_if_token("v").alias("v"))
    twice = once.select(null_if_token("v").alias("v"))
    expected = [None, " NA", "na", "Null", None, None, None, "x", None]
    assert [r[0] for r in once.collect()] == expected
    assert [r[0] for r in twice.collect()] == expected


def test_nan_to_null_keeps_infinity(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (1.5,), (None,)], "v double")
    from sheetflow.functions.casts import nan_to_null

    got = [r[0] for r in df.select(nan_to_null("v")).collect()]
    assert got[0] is None and got[1] == float("inf") and got[2] == 1.5 and got[3] is None
    assert df.select(nan_to_null("v").alias("v")).filter(F.isnan("v")).count() == 0
