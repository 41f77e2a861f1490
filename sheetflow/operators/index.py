"""Dense 0-based row index over a total order, without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Instead the rows are range-partitioned and sorted on the order (plus a
tie-breaker, so that even a run of identical rows is split across
partitions) and written once as Parquet in the shared folder: one file per
range partition, named by partition number, rows in sorted order. Reading
that table back, Parquet's file name and row position inside the file give
every row's place: ``offset of its file + row position``. Only one count
per file travels to a tiny window; the offsets are joined back by broadcast
(their size is the number of files, not the data).

The written table also cuts the lineage: a lost executor costs a re-read,
not a recomputation of the upstream plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetflow.session import new_work_dir


def file_order(name: str) -> list[Column]:
    """Partition and file number in the name of a file that Spark wrote."""
    return [F.regexp_extract(name, pattern, 1).cast("long") for pattern in (r"^part-(\d+)", r"c(\d+)[.]")]


def with_dense_index(
    df: DataFrame,
    order: list,
    index_col: str = "index",
    num_partitions: int | None = None,
    location: str | None = None,
) -> DataFrame:
    """``df`` with ``index_col`` first: each row's 0-based position in ``order``.

    ``order`` is a list of column names (ascending, nulls first) or sort
    expressions. Positions run 0..n-1 without gaps whatever the partitioning;
    rows equal on the whole order take consecutive positions in any order.
    The sorted rows are written to ``location`` (a fresh folder under the
    shared checkpoint root by default).
    """
    spark = df.sparkSession
    columns = df.columns
    path = location or new_work_dir(spark, "dense_index")
    sort = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    sort.append(F.col("_tie").asc())
    staged = df.withColumn("_tie", F.monotonically_increasing_id())
    staged = (
        staged.repartitionByRange(num_partitions, *sort)
        if num_partitions
        else staged.repartitionByRange(*sort)
    )
    # Spark names each output file after its task's partition (part-00000-...) and numbers the
    # files of one task at the end (c000, c001), so these two numbers give the range order.
    staged.sortWithinPartitions(*sort).drop("_tie").write.parquet(path)

    written = spark.read.parquet(path)
    placed = written.select(
        *columns, F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_pos")
    )
    counts = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*file_order("_file")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return placed.join(F.broadcast(offsets), "_file").select(
        (F.col("_off") + F.col("_pos")).alias(index_col), *columns
    )
