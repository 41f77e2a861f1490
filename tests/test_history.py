"""Histories of rows; the rows of the first test are made up for it."""

import os

import pyarrow.parquet as pq

from sheetflow.plans.history import customers_history, load_history
from sheetflow.sinks.dataset import DatasetStore


def test_versions_over_several_loads(spark, work):
    store = DatasetStore(spark, work)
    loads = [
        (1, [("a", "x"), ("b", None), ("c", "z")], {("a", "x", 1, None), ("b", None, 1, None), ("c", "z", 1, None)}),
        # a changes, b stays, c vanishes and d is new.
        (2, [("a", "y"), ("b", None), ("d", "")], {("a", "x", 1, 2), ("a", "y", 2, None), ("b", None, 1, None), ("c", "z", 1, 2), ("d", "", 2, None)}),
        (2, [("a", "y"), ("b", None), ("d", "")], {("a", "x", 1, 2), ("a", "y", 2, None), ("b", None, 1, None), ("c", "z", 1, 2), ("d", "", 2, None)}),
        # a has its first value again, which is a version of its own; empty text is not NULL.
        (3, [("a", "x"), ("d", None)], {("a", "x", 1, 2), ("a", "y", 2, 3), ("a", "x", 3, None), ("b", None, 1, 3), ("c", "z", 1, 2), ("d", "", 2, 3), ("d", None, 3, None)}),
    ]
    for load, rows, want in loads:
        found = [tuple(r) for r in load_history(store, "t", spark.createDataFrame(rows, "id string, v string"), load).collect()]
        assert len(found) == len(want) and set(found) == want


def test_customers_history_equals_a_plain_scan(spark, small):
    table = lambda name: [tuple(r.values()) for r in pq.read_table(os.path.join(small, f"{name}.parquet")).to_pylist()]
    lookup = {}
    for country, region, currency in sorted(table("geo_lookup"), key=lambda r: [(v is None, v or "") for v in r], reverse=True):
        lookup[country] = (country, region, currency)
    lookup.pop(None, None)
    new = {r[0]: (*r[:4], *lookup.get(r[4], (None, None, None))) for r in table("shop_customers")}
    old = {r[0]: r[:7] for r in table("target_customers")}
    want = {(*row, 1, None if new.get(key) == row else 2) for key, row in old.items()}
    want |= {(*row, 2, None) for key, row in new.items() if old.get(key) != row}
    found = [tuple(r) for r in customers_history(spark, small).collect()]
    assert len(found) == len(want) and set(found) == want
    assert {(r[7], r[8]) for r in found} == {(1, None), (1, 2), (2, None)}
