"""Strict, session-independent conversions from export text.

Spark's plain ``cast`` raises under ANSI mode and its lenient form accepts
more than a number grammar (for example digits of other scripts). Each rule
here first extracts the text a number grammar allows, then uses ``try_cast``,
so the result is the same whatever ``spark.sql.ansi.enabled`` says and a bad
value becomes NULL instead of failing the job. Everything stays a JVM-side
expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text: optional sign, plain or exponent notation, surrounded by any white space.
_DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
# Integer text: optional sign and decimal digits, surrounded by any white space.
_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"

# Texts a spreadsheet reader treats as missing by default (the pandas
# ``read_excel``/``read_csv`` default ``na_values``), plus the empty text.
SPREADSHEET_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_from_text(c, precision: int = 10, scale: int = 2) -> Column:
    """Text to ``decimal(precision, scale)``, rounding half away from zero.

    White space around the number is ignored; signed plain or exponent
    notation converts. Anything else (thousands separators, currency signs,
    ``NaN``, empty text) and values that overflow once rounded give NULL.
    A number that is zero, or so small that it can only round to it, is not
    converted by its exponent, since writing out a far one takes very long.
    """
    number = F.regexp_extract(_col(c), _DECIMAL_TEXT, 1)
    exponent = F.regexp_extract(number, r"[eE]([+-]?\d+)$", 1).try_cast("double")
    whole = F.length(F.regexp_extract(number, r"^[+-]?0*(\d*)", 1))
    is_zero = F.rlike(number, F.lit(r"^[+-]?[0.]+[eE]"))
    target = f"decimal({precision},{scale})"
    return F.when(is_zero | (exponent + whole < -scale), F.lit(0).cast(target)).otherwise(number.try_cast(target))


def int_from_text(c) -> Column:
    """Text to a 32-bit int: optional sign and digits only, white space ignored, else NULL."""
    return F.regexp_extract(_col(c), _INTEGER_TEXT, 1).try_cast("int")


def decimal_from_double(c, precision: int = 10, scale: int = 2) -> Column:
    """Double to ``decimal(precision, scale)`` from its shortest decimal text.

    1.005 gives 1.01, as the printed value suggests; NaN, infinities and
    overflowing values give NULL.
    """
    return _col(c).try_cast(f"decimal({precision},{scale})")


def null_if_token(c, tokens=SPREADSHEET_NULL_TOKENS) -> Column:
    """NULL where the whole text equals one of ``tokens`` (exact, case-sensitive, untrimmed)."""
    col = _col(c)
    return F.when(~col.isin(list(tokens)), col)


def nan_to_null(c) -> Column:
    """NULL where a float or double is NaN; infinities and other values stay."""
    col = _col(c)
    return F.when(~F.isnan(col), col)
