"""Hot keys: a third of all rows on one key must not end up in one task."""

from pyspark.sql import functions as F

from sheetflow.operators.index import with_dense_index
from sheetflow.operators.latest import last_per_key, one_per_key


def _skewed(spark, n=6000):
    # made-up rows: one third share a single key and are identical
    hot = spark.range(n // 3).select(F.lit("7").alias("k"), F.lit("same").alias("v"))
    rest = spark.range(n - n // 3).select(F.col("id").cast("string").alias("k"), F.lit("x").alias("v"))
    return hot.unionByName(rest)


def test_dense_index_splits_a_run_of_identical_rows(spark, work):
    import os

    import pyarrow.parquet as pq

    df = _skewed(spark)
    where = os.path.join(work, "indexed")
    indexed = with_dense_index(df, ["k", "v"], num_partitions=6, location=where)
    sizes = [pq.read_metadata(os.path.join(where, f)).num_rows for f in os.listdir(where) if f.endswith(".parquet")]
    assert sum(sizes) == 6000
    assert max(sizes) < 2000  # the 2000 identical rows were not written by one task
    got = sorted(r["index"] for r in indexed.select("index").collect())
    assert got == list(range(6000))


def test_key_resolution_combines_map_side(spark):
    df = _skewed(spark).withColumn("seq", F.monotonically_increasing_id())
    for plan_df in (last_per_key(df, ["k"], ["seq"]), one_per_key(df.drop("seq"), ["k"])):
        plan = plan_df._jdf.queryExecution().executedPlan().toString()
        assert "partial_" in plan  # each task reduces a hot key to one row before the shuffle
    assert last_per_key(df, ["k"], ["seq"]).filter("k = '7'").count() == 1
