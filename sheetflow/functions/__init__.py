"""Column expressions used by the jobs; all of them are native Spark expressions."""

from sheetflow.functions.casts import (
    SPREADSHEET_NULL_TOKENS,
    decimal_from_double,
    decimal_from_text,
    int_from_text,
    nan_to_null,
    null_if_token,
)

__all__ = [
    "SPREADSHEET_NULL_TOKENS",
    "decimal_from_double",
    "decimal_from_text",
    "int_from_text",
    "nan_to_null",
    "null_if_token",
]
