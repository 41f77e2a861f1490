"""Properties of the operators over generated tables (small, made-up values)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheetflow.operators import sync as ops
from sheetflow.operators.index import with_dense_index
from sheetflow.operators.joins import left_join

texts = st.one_of(st.none(), st.sampled_from(["", "a", "b", " a", "NA", "10", "2", "é"]))
rows = st.lists(st.tuples(texts, texts), min_size=0, max_size=25)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows)
def test_dedup_is_idempotent(spark, data):
    df = spark.createDataFrame(data, "k string, v string")
    once = df.dropDuplicates()
    assert sorted(once.collect(), key=str) == sorted(once.dropDuplicates().collect(), key=str)
    assert once.count() == len(set(data))


@SETTINGS
@given(rows, st.integers(min_value=1, max_value=7))
def test_dense_index_is_exact_under_any_partitioning(spark, data, parts):
    df = spark.createDataFrame(data, "k string, v string").repartition(parts)
    indexed = with_dense_index(df, ["k", "v"], num_partitions=parts).collect()
    assert sorted(r["index"] for r in indexed) == list(range(len(data)))
    ordered = [(r.k, r.v) for r in sorted(indexed, key=lambda r: r["index"])]
    key = lambda t: tuple((x is not None, x.encode() if x else b"") for x in t)  # nulls first, code point order
    assert ordered == sorted(data, key=key)


@SETTINGS
@given(rows, rows)
def test_left_join_keeps_every_left_row(spark, left, right):
    l = spark.createDataFrame(left, "k string, v string")
    r = spark.createDataFrame(right, "k2 string, w string")
    joined = left_join(l, r, "k", "k2")
    matches = {}
    for k, _ in right:
        if k is not None:
            matches[k] = matches.get(k, 0) + 1
    assert joined.count() == sum(max(1, matches.get(k, 0)) if k is not None else 1 for k, _ in left)


@SETTINGS
@given(rows, rows)
def test_sync_twice_changes_nothing(spark, target_rows, source_rows):
    target = spark.createDataFrame([t for t in target_rows if t[0] is not None], "k string, v string") \
        .dropDuplicates(["k"])
    source = spark.createDataFrame([s for s in source_rows if s[0] is not None], "k string, v string")
    if source.count() == 0:
        return
    first, _ = ops.sync(target, source, ["k"], ["k", "v"])
    first = spark.createDataFrame(first.collect(), first.schema)
    second, counts = ops.sync(first, source, ["k"], ["k", "v"])
    assert counts["deleted"] == 0
    assert sorted(second.collect(), key=str) == sorted(first.collect(), key=str)
    changes = ops.change_set(first, ops.resolve_source(source, ["k"]), ["k"], ["v"])
    assert changes.filter(F.col("action") != "unchanged").count() == 0
