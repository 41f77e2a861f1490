"""Table profiles: shape, types, null counts, distinct estimates and repeats.

Each profile of a table is one aggregate pass (partial aggregation per task,
one small final merge); per-column results are unpivoted from the single
aggregate row with ``explode`` of a literal array, never by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_shape(name: str, df: DataFrame) -> DataFrame:
    """``table_name, column_name, position, data_type, row_count, column_count`` per column."""
    cols = F.array(
        *[
            F.struct(F.lit(c.name).alias("column_name"), F.lit(i + 1).alias("position"),
                     F.lit(c.dataType.simpleString()).alias("data_type"))
            for i, c in enumerate(df.schema.fields)
        ]
    )
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(
        F.lit(name).alias("table_name"), F.explode(cols).alias("c"), "row_count"
    ).select(
        "table_name", "c.column_name", "c.position", "c.data_type", "row_count",
        F.lit(len(df.columns)).alias("column_count"),
    )


def column_profile(name: str, df: DataFrame, lg_k: int = 14) -> DataFrame:
    """``table_name, column_name, rows, nulls, approx_distinct`` per column.

    Row and null counts are exact; distinct values are estimated with an
    HLL sketch of ``2**lg_k`` buckets (relative standard error about
    ``1.04 / sqrt(2**lg_k)``, 0.8% at the default). Sketches stay sparse
    for small cardinalities, merge across tasks, and NULLs are not counted,
    so an all-NULL column estimates 0. Empty text is a value like any other.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    # The sketch skips empty text, so every value gets a prefix.
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(c).cast("string")), lg_k)).alias(f"_d{i}"))
    stats = df.agg(*aggs)
    cols = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"),
                     F.col(f"_d{i}").cast("bigint").alias("approx_distinct"))
            for i, c in enumerate(df.columns)
        ]
    )
    return stats.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), F.explode(cols).alias("c")) \
        .select("table_name", "c.column_name", "rows", "c.nulls", "c.approx_distinct")


def duplicate_profile(name: str, df: DataFrame, id_col: str) -> DataFrame:
    """Exact repeats and conflicting ids of one table, as one row.

    ``rows``, ``distinct_rows``, ``repeated_rows``; over the id column:
    ``distinct_ids`` (non-null), ``conflicting_ids`` (ids on two or more
    distinct rows) and ``null_ids`` (rows with a NULL id). Two shuffles: the
    distinct rows (with their multiplicity), then the ids of those rows.
    """
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = distinct.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("_variants"), F.sum("_n").alias("_rows")
    )
    return per_id.agg(
        F.sum("_rows").alias("rows"),
        F.sum("_variants").alias("distinct_rows"),
        F.count(id_col).alias("distinct_ids"),
        F.count_if(F.col(id_col).isNotNull() & (F.col("_variants") > 1)).alias("conflicting_ids"),
        F.coalesce(F.sum(F.when(F.col(id_col).isNull(), F.col("_rows"))), F.lit(0)).alias("null_ids"),
    ).select(
        F.lit(name).alias("table_name"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0))).cast("bigint").alias("repeated_rows"),
        F.col("distinct_ids").cast("bigint").alias("distinct_ids"),
        F.col("conflicting_ids").cast("bigint").alias("conflicting_ids"),
        F.col("null_ids").cast("bigint").alias("null_ids"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    """``unionByName`` of several frames of the same shape."""
    return _union_all(frames)
