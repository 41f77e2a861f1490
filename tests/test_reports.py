import os
from bisect import bisect_left, bisect_right
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from sheetflow.functions.casts import decimal_from_text
from sheetflow.plans import reports, retention
from sheetflow.sinks.dataset import DatasetStore
from tests.oracle import assert_same

JOBS = [
    (reports.sales_report_monthly, reports.SALES_REPORT_MONTHLY_SQL),
    (reports.fulfilment_times, reports.FULFILMENT_TIMES_SQL),
    (reports.customer_cohorts, reports.CUSTOMER_COHORTS_SQL),
    (retention.extract_version_retention, retention.EXTRACT_VERSION_RETENTION_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_sql(spark, data_root, tables, job, sql):
    folder = os.path.join(data_root, tables)
    assert_same(job(spark, folder), folder, sql)


def test_dates(spark):
    texts = ["2020-02-29", "2020-02-29 23:59:59", "02/29/2020", "2021-02-29", "2020-2-9", " 2020-02-29", "2020-02-29\n", "29/02/2020", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(reports.date_from_text("t")).collect()
    assert [r[0] for r in rows] == [date(2020, 2, 29)] * 3 + [None] * 7


def test_retention_keeps_what_is_used_or_young(spark):
    def version(n, *folders):
        tables = list(zip(retention.TABLES, folders, strict=False)) or None
        return f"r{n}", "shop", n, datetime(2024, 1, n), tables

    commits = spark.createDataFrame(
        [version(1, "o1", "c1", "p1"), version(2), version(3, "o3", "c1", "p3"), version(4, "o4")],
        "record_path string, dataset string, version long, committed_ts timestamp, tables array<struct<table_name string, folder string>>")
    made = {"o1": 1, "c1": 1, "p1": 1, "o3": 2, "p3": 2, "o4": 3, "left": 2, "young": 5}
    folders = spark.createDataFrame(
        [(f, "shop", datetime(2024, 1, d)) for f, d in made.items()] + [("other", "unpublished", datetime(2024, 1, 1))],
        "folder string, dataset string, created_ts timestamp")
    found = {(r.kind, r.path) for r in retention.removable(commits, folders).collect()}
    assert found == {("version", "r1"), ("version", "r2"), ("folder", "o1"), ("folder", "p1"), ("folder", "left")}


def test_price_distribution(spark, medium, work):
    """Every quantile lies within a point of rank of the exact prices, also after months were added."""
    found = {r.period: r for r in reports.price_distribution(spark, medium, work).collect()}
    orders = reports._last(spark, medium, "shop_orders", "id", ["purchase_ts", "usd_price"])
    prices = {}
    for r in orders.select(F.date_format(reports.date_from_text("purchase_ts"), "yyyy-MM").alias("month"), decimal_from_text("usd_price").alias("price")).collect():
        for period in {r.month, r.month and r.month[:4], "all"} - {None} if r.price is not None else ():
            prices.setdefault(period, []).append(r.price)
    assert set(found) == set(prices)
    for period, row in found.items():
        known = sorted(prices[period])
        assert (row.orders, row.min_price, row.max_price) == (len(known), known[0], known[-1])
        quantiles = [row[f"p{p:02d}"] for p in reports.PERCENTILES]
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(known)
        for p, value in zip(reports.PERCENTILES, quantiles, strict=True):
            assert bisect_left(known, value) <= (p + 1) / 100 * len(known) and bisect_right(known, value) >= (p - 1) / 100 * len(known)

    again = reports.price_summaries(spark.createDataFrame([("2021-04", 5.0), ("2031-01", 7.0)], "month string, price double").withColumn("price", F.col("price").cast("decimal(10,2)")))
    store = DatasetStore(spark, work)
    reports.add_price_summaries(store, again)
    summaries = {r.month: r.orders for r in store.read("price_summaries").collect()}
    assert (summaries["2021-04"], summaries["2031-01"], summaries["2021-05"]) == (1, 1, found["2021-05"].orders)
