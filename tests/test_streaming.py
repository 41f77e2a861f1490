import os

import pyarrow.parquet as pq

from sheetflow.plans import models
from sheetflow.plans import workbooks as wb
from sheetflow.streaming import customers, orders, workbooks
from tests.oracle import assert_same, multiset


def _land(src_folder, dst_folder, name, pieces, upto):
    """Copy the first ``upto`` of ``pieces`` row ranges of a table as separate landed files."""
    table = pq.read_table(os.path.join(src_folder, name + ".parquet"))
    out = os.path.join(dst_folder, name + ".parquet")
    os.makedirs(out, exist_ok=True)
    n = table.num_rows
    for i in range(upto):
        part = table.slice(n * i // pieces, n * (i + 1) // pieces - n * i // pieces)
        pq.write_table(part, os.path.join(out, f"part-{i:03d}.parquet"))


def test_stream_dedup_matches_distinct(spark, small, work):
    assert_same(orders.orders_stream_dedup(spark, small, work), small, "SELECT DISTINCT * FROM shop_orders")


def test_orders_stream_matches_model(spark, small, work):
    assert_same(orders.orders_model_stream(spark, small, work), small, models.ORDERS_MODEL_SQL)


def test_orders_stream_resumes_without_repeats_or_losses(spark, small, work, tmp_path_factory):
    landing = str(tmp_path_factory.mktemp("landing"))
    # status rows land later than their orders: the last pieces of each table arrive in a second run
    _land(small, landing, "shop_orders", 4, 3)
    _land(small, landing, "order_status", 4, 1)
    orders.orders_model_stream(spark, landing, work, max_files_per_trigger=1)
    _land(small, landing, "shop_orders", 4, 4)
    _land(small, landing, "order_status", 4, 4)
    result = orders.orders_model_stream(spark, landing, work, max_files_per_trigger=1)
    assert_same(result, small, models.ORDERS_MODEL_SQL)
    dedup_at = os.path.join(work, "dedup")
    _land(small, landing, "shop_orders", 4, 4)
    orders.orders_stream_dedup(spark, landing, dedup_at)
    again = orders.orders_stream_dedup(spark, landing, dedup_at)
    assert_same(again, small, "SELECT DISTINCT * FROM shop_orders")


def _expected_customers(folder):
    rows = pq.read_table(os.path.join(folder, "shop_customers.parquet")).to_pylist()
    last = {}
    for r in rows:  # export order: later rows win
        last[r["id"]] = r
    geo = {}
    for g in pq.read_table(os.path.join(folder, "geo_lookup.parquet")).to_pylist():
        geo.setdefault(g["country"], set()).add((g["country"], g["region"], g["currency"]))
    target = {r["customer_id"]: r for r in pq.read_table(os.path.join(folder, "target_customers.parquet")).to_pylist()}
    return last, geo, target


def _check_customers(got, folder):
    last, geo, target = _expected_customers(folder)
    assert set(got) == set(last) | set(target)
    for k, r in got.items():
        if k in last:
            src = last[k]
            assert (r.marketing_channel, r.account_creation_method, r.created_on) == (
                src["marketing_channel"], src["account_creation_method"], src["created_on"])
            options = geo.get(src["country_code"], {(None, None, None)}) if src["country_code"] is not None else {(None, None, None)}
            assert (r.country, r.region, r.currency) in options
            assert r.crm_segment == (target[k]["crm_segment"] if k in target else None)
        else:
            assert tuple(r) == tuple(target[k].values())


def test_customers_upsert_stream(spark, small, work):
    got = {r.customer_id: r for r in customers.customers_upsert_stream(spark, small, work).collect()}
    _check_customers(got, small)
    # replaying the same stream changes nothing
    again = {r.customer_id: tuple(r) for r in customers.customers_upsert_stream(spark, small, work).collect()}
    assert again == {k: tuple(v) for k, v in got.items()}


def test_workbook_stream_stages_each_file_once(spark, medium, work):
    result = workbooks.workbook_stream_ingest(spark, medium, work)
    quarantined = {r.file_id for r in wb.workbook_quarantine(spark, medium).collect()}
    listed = {r.file_id for r in spark.read.parquet(os.path.join(medium, "workbook_files.parquet")).select("file_id").collect()}
    rows = [tuple(r) for r in result.collect()]
    assert {r[0] for r in rows} == listed - quarantined
    assert len(rows) == len(listed - quarantined)
    again = workbooks.workbook_stream_ingest(spark, medium, work)
    assert multiset(tuple(r) for r in again.collect()) == multiset(rows)


def test_customer_upserts_rewrite_only_touched_buckets(spark, small, work, tmp_path_factory):
    from sheetflow.sinks.dataset import DatasetStore

    landing = str(tmp_path_factory.mktemp("landing"))
    for name in ("geo_lookup", "target_customers"):
        os.symlink(os.path.join(small, name + ".parquet"), os.path.join(landing, name + ".parquet"))
    _land(small, landing, "shop_customers", 8, 7)
    customers.customers_upsert_stream(spark, landing, work, max_files_per_trigger=1, buckets=64)
    store = DatasetStore(spark, os.path.join(work, "table"))
    before = store.tables()["customers"]["parts"]
    _land(small, landing, "shop_customers", 8, 8)  # one more small file lands
    result = customers.customers_upsert_stream(spark, landing, work, max_files_per_trigger=1, buckets=64)
    after = store.tables()["customers"]["parts"]
    changed = {b for b in after if after[b] != before.get(b)}
    assert 0 < len(changed) < 64
    _check_customers({r.customer_id: r for r in result.collect()}, small)


def test_orders_without_any_status_yet(spark, small, work, tmp_path_factory):
    import pyarrow as pa

    landing = str(tmp_path_factory.mktemp("landing"))
    _land(small, landing, "shop_orders", 2, 2)
    schema = pq.read_schema(os.path.join(small, "order_status.parquet"))
    os.makedirs(os.path.join(landing, "order_status.parquet"))
    pq.write_table(pa.Table.from_pylist([], schema), os.path.join(landing, "order_status.parquet", "part-000.parquet"))
    result = orders.orders_model_stream(spark, landing, work)
    rows = result.collect()
    assert rows and all(r.ship_ts is None and r.purchase_ts is None for r in rows)
    assert_same(result, small, """WITH o AS (SELECT DISTINCT * FROM shop_orders)
        SELECT id AS order_id, customer_id, product_id, currency,
          TRY_CAST(regexp_extract(local_price, '^\\s*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)\\s*$', 1) AS DECIMAL(10,2)) AS local_price,
          TRY_CAST(regexp_extract(usd_price, '^\\s*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)\\s*$', 1) AS DECIMAL(10,2)) AS usd_price,
          purchase_platform, CAST(NULL AS VARCHAR) AS purchase_ts, CAST(NULL AS VARCHAR) AS ship_ts,
          CAST(NULL AS VARCHAR) AS delivery_ts, CAST(NULL AS VARCHAR) AS refund_ts FROM o""")


def _land_rows(folder, name, number, rows):
    """Land one more file of an export; the rows are made up for the tests."""
    import pyarrow as pa

    from sheetflow.sources.exports import EXPORT_COLUMNS

    out = os.path.join(folder, name + ".parquet")
    os.makedirs(out, exist_ok=True)
    schema = pa.schema([(c, pa.string()) for c in EXPORT_COLUMNS[name]])
    rows = [dict(zip(EXPORT_COLUMNS[name], r, strict=True)) for r in rows]
    pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(out, f"part-{number:03d}.parquet"))


def test_orders_table_holds_every_row_after_each_load(spark, work, tmp_path_factory):
    from sheetflow.sinks.dataset import DatasetStore

    landing = str(tmp_path_factory.mktemp("landing"))

    def order(i, ts="t0"):
        return (i, "c", "p", ts, "EUR", "1.5", "x", "web")

    def load():
        orders.orders_model_stream(spark, landing, work)
        rows = DatasetStore(spark, os.path.join(work, "table")).read("orders").collect()
        assert {(str(r.local_price), r.usd_price) for r in rows} == {("1.50", None)}
        return multiset((r.order_id, r.purchase_ts, r.ship_ts) for r in rows)

    _land_rows(landing, "shop_orders", 0, [order("1"), order("1"), order("2"), order("2", "t1"), order(None)])
    _land_rows(landing, "order_status", 0, [("1", None, None, None, None), ("3", "a", "b", None, None), (None, "a", "b", None, None)])
    first = [("1", None, None), ("2", None, None), ("2", None, None), (None, None, None)]
    assert load() == multiset(first)
    # a second status next to an empty one, a late first status, an order after its status, and repeats
    _land_rows(landing, "shop_orders", 1, [order("1"), order("3"), order(None)])
    _land_rows(landing, "order_status", 1, [("1", "c", "d", None, None), ("2", "e", None, None, None), ("3", "a", "b", None, None)])
    second = [("1", None, None), ("1", "c", "d"), ("2", "e", None), ("2", "e", None), ("3", "a", "b"), (None, None, None)]
    assert load() == multiset(second)
    _land_rows(landing, "order_status", 2, [("2", "f", None, None, None)])
    assert load() == multiset([*second, ("2", "f", None), ("2", "f", None)])


def test_orders_stream_stopped_before_its_commit_resumes(spark, small, work, tmp_path_factory, monkeypatch):
    import pytest

    from sheetflow.sinks.dataset import DatasetStore

    landing = str(tmp_path_factory.mktemp("landing"))
    _land(small, landing, "shop_orders", 2, 1)
    _land(small, landing, "order_status", 2, 1)
    before = multiset(tuple(r) for r in orders.orders_model_stream(spark, landing, work).collect())
    _land(small, landing, "shop_orders", 2, 2)
    _land(small, landing, "order_status", 2, 2)
    with monkeypatch.context() as m:
        m.setattr(DatasetStore, "commit", lambda *a, **k: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            orders.orders_model_stream(spark, landing, work)
    store = DatasetStore(spark, os.path.join(work, "table"))
    assert multiset(tuple(r) for r in store.read("orders").collect()) == before
    assert_same(orders.orders_model_stream(spark, landing, work), small, models.ORDERS_MODEL_SQL)
