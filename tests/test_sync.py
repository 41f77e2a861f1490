import os

import duckdb
import pytest
from pyspark.sql import functions as F

from sheetflow.operators import sync as ops
from sheetflow.operators.checks import ColumnDef, TableDefinition
from sheetflow.plans import customer_sync as cs
from sheetflow.sinks.dataset import DatasetStore
from sheetflow.sinks.keyed import ParquetTarget
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job, sql",
    [
        (cs.target_key_scan, cs.TARGET_KEY_SCAN_SQL),
        (cs.stale_keys, cs.STALE_KEYS_SQL),
        (cs.delete_stale, cs.DELETE_STALE_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_job_matches_sql(spark, medium, job, sql):
    assert_same(job(spark, medium), medium, sql)


def test_missing_target_gives_no_keys(spark, work):
    assert cs.target_key_scan(spark, work).count() == 0


def _frames(spark):
    # made-up target and source rows
    target = spark.createDataFrame(
        [("1", "a", "s1"), ("2", "b", "s2"), ("3", "c", "s3"), ("4", "d", "s4")], "k string, v string, extra string"
    )
    source = spark.createDataFrame([("1", "a", 1), ("2", None, 1), ("5", "x", 1), ("5", "y", 2)], "k string, v string, seq int")
    return target, source


def test_sync_hand_cases(spark):
    target, source = _frames(spark)
    resolved = ops.resolve_source(source, ["k"], seq="seq")
    changes = {r.k: r.action for r in ops.change_set(target, resolved, ["k"], ["v"]).collect()}
    assert changes == {"1": "unchanged", "2": "update", "3": "delete", "4": "delete", "5": "insert"}
    synced = ops.upsert(ops.delete_stale(target, resolved, ["k"]), resolved, ["k"], ["k", "v"])
    assert sorted(map(tuple, synced.collect()), key=str) == sorted(
        [("1", "a", "s1"), ("2", None, "s2"), ("5", "y", None)], key=str
    )
    upserted = ops.upsert(target, resolved, ["k"], ["k", "v"])
    assert {r.k for r in upserted.collect()} == {"1", "2", "3", "4", "5"}


def test_sync_refuses_empty_source_and_null_keys(spark):
    target, source = _frames(spark)
    with pytest.raises(ValueError):
        ops.sync(target, source.limit(0), ["k"], ["k", "v"])
    new, counts = ops.sync(target, source.limit(0), ["k"], ["k", "v"], allow_delete_all=True)
    assert new.count() == 0 and counts["deleted"] == 4
    with pytest.raises(ValueError):
        ops.sync(target, source.union(spark.createDataFrame([(None, "z", 3)], source.schema)), ["k"], ["k", "v"])


def test_sync_with_only_key_columns(spark):
    target = spark.createDataFrame([("1", "a"), ("2", "b")], "k1 string, k2 string")
    source = spark.createDataFrame([("2", "b"), ("3", "c")], "k1 string, k2 string")
    new, counts = ops.sync(target, source, ["k1", "k2"], ["k1", "k2"])
    assert sorted(map(tuple, new.collect())) == [("2", "b"), ("3", "c")]
    assert counts == {"deleted": 1, "upserted": 2}


def _expected_sync(folder):
    con = duckdb.connect()
    for t in ("shop_customers", "geo_lookup", "target_customers"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    src = con.execute(
        "SELECT DISTINCT c.id, c.marketing_channel, c.account_creation_method, c.created_on, g.country, g.region, g.currency "
        "FROM (SELECT DISTINCT * FROM shop_customers) c LEFT JOIN (SELECT DISTINCT * FROM geo_lookup) g "
        "ON c.country_code = g.country"
    ).fetchall()
    target = {r[0]: r for r in con.execute("SELECT * FROM target_customers").fetchall()}
    by_key = {}
    for r in src:
        by_key.setdefault(r[0], []).append(r)
    return target, by_key


def test_sync_customers_against_brute_force(spark, medium, work):
    target, by_key = _expected_sync(medium)
    got = {r.customer_id: tuple(r) for r in cs.sync_customers(spark, medium, location=work).collect()}
    assert set(got) == set(by_key)
    for k, row in got.items():
        assert row[7] == (target[k][7] if k in target else None)
        assert row[:7] in by_key[k]
    upserted = {r.customer_id: tuple(r) for r in cs.upsert_customers(spark, medium).collect()}
    assert set(upserted) == set(by_key) | set(target)
    changes = {r.customer_id: r.action for r in cs.sync_change_set(spark, medium).collect()}
    for k, action in changes.items():
        if k not in target:
            assert action == "insert"
        elif k not in by_key:
            assert action == "delete"
        elif len(by_key[k]) == 1:
            assert action == ("unchanged" if target[k][:7] == by_key[k][0] else "update")


def test_second_sync_changes_nothing(spark, medium):
    got = {r.action: r.keys for r in cs.sync_second_run(spark, medium).collect()}
    _, by_key = _expected_sync(medium)
    assert got == {"insert": 0, "update": 0, "delete": 0, "unchanged": len(by_key)}


def test_failed_sync_leaves_store_unchanged(spark, medium, work):
    store = DatasetStore(spark, work)
    store.adopt({"customers": os.path.join(medium, "target_customers.parquet")})
    before = store.current_version()
    bad = cs.customers_model(spark, medium).limit(0)
    with pytest.raises(ValueError):
        cs.sync_into_store(store, "customers", bad, ["customer_id"], cs.CUSTOMER_COLUMNS)
    assert store.current_version() == before


def test_delete_guard(spark, medium, work):
    keys = lambda a, b: spark.range(a, b).select(F.col("id").cast("string").alias("customer_id"))
    row = lambda target, source: tuple(cs.estimated_loss(target, source, "customer_id").first())
    assert row(keys(0, 100), keys(5, 200).union(keys(5, 200))) == (100, 5, 0.05, False)
    assert row(keys(0, 100), keys(20, 200)) == (100, 20, 0.2, True)
    assert row(keys(0, 100), keys(0, 0)) == (100, 100, 1.0, True)
    assert row(keys(0, 0), keys(0, 10)) == (0, 0, 0.0, False)
    many = cs.estimated_loss(keys(0, 1_000_000), keys(100_000, 3_000_000), "customer_id").first()
    assert abs(many.lost_keys - 100_000) < 20_000
    with pytest.raises(ValueError, match="nothing was changed"):
        cs.sync_customers_guarded(spark, medium, work, allowed=0.01)
    assert not DatasetStore(spark, work).has_table("customers")
    assert cs.sync_customers_guarded(spark, medium, work).count() > 0


def test_first_sync_moves_no_rows(spark, work):
    """All rows of a table that was just created come from the source as they are."""
    definition = TableDefinition("orders", (ColumnDef("k", "bigint", False), ColumnDef("v", "string")), ("k",))
    target = ParquetTarget(spark, work)
    target.create_tables([definition])
    source = spark.range(5).selectExpr("id AS k", "string(id) AS v")
    new, counts = ops.sync(target.read("orders"), source, ["k"], ["k", "v"], source_unique=True)
    plan = new._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and counts == {"deleted": 0, "upserted": 5}
    assert {tuple(r) for r in new.collect()} == {(i, str(i)) for i in range(5)}
