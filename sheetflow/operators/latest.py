"""Resolve repeated keys to one row: the last in a given order, or a fixed pick."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_per_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value, as row-by-row upserts leave it.

    ``max_by`` is a plain aggregate, so each task first keeps its own last
    row per key (map-side) and only those travel through the shuffle; a hot
    key costs one row per task, not all of its rows in one task.
    """
    columns = columns or [c for c in df.columns if c not in order]
    payload = [c for c in columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*payload), F.struct(*order)).alias("_last")
    )
    return picked.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in payload]).select(*columns)


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, the same in every run: the greatest row by value.

    Used where a source has several distinct rows for a key and any one of
    them may apply, but repeated runs must agree.
    """
    payload = [c for c in df.columns if c not in keys]
    if not payload:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(F.max(F.struct(*payload)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])
