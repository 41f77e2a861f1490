import os

import duckdb
import pyarrow.parquet as pq
import pytest

from sheetflow.plans import quality as q
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job, sql",
    [
        (q.orphan_order_refs, q.ORPHAN_ORDER_REFS_SQL),
        (q.status_fanout, q.STATUS_FANOUT_SQL),
        (q.unmatched_country_codes, q.UNMATCHED_COUNTRY_CODES_SQL),
        (q.orphan_status_rows, q.ORPHAN_STATUS_ROWS_SQL),
        (q.check_constraints, q.CHECK_CONSTRAINTS_SQL),
        (q.quarantine_orders, q.QUARANTINE_ORDERS_SQL),
        (q.check_primary_key, q.CHECK_PRIMARY_KEY_SQL),
        (q.table_profile, q.TABLE_PROFILE_SQL),
        (q.duplicate_summary, q.DUPLICATE_SUMMARY_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_job_matches_sql(spark, medium, job, sql):
    assert_same(job(spark, medium), medium, sql)


def test_odd_tables_run(spark, data_root):
    odd = os.path.join(data_root, "odd")
    assert_same(q.duplicate_summary(spark, odd), odd, q.DUPLICATE_SUMMARY_SQL)
    assert_same(q.check_primary_key(spark, odd), odd, q.CHECK_PRIMARY_KEY_SQL)


def test_last_row_per_key_matches_a_scan_in_file_order(spark, medium):
    table = pq.read_table(os.path.join(medium, "shop_customers.parquet")).to_pylist()
    last = {}
    for row in table:  # file order: a later row for the same id replaces the earlier one
        last[row["id"]] = tuple(row.values())
    got = {r["id"]: tuple(r) for r in q.last_row_per_key(spark, medium).collect()}
    assert got == last


def test_column_profile_is_exact_on_counts_and_close_on_distinct(spark, medium):
    got = {(r.table_name, r.column_name): r for r in q.column_profile_approx(spark, medium).collect()}
    con = duckdb.connect()
    for t in q.SALES_EXPORTS:
        path = os.path.join(medium, t + ".parquet")
        cols = [c[0] for c in con.execute(f"DESCRIBE SELECT * FROM '{path}'").fetchall()]
        for c in cols:
            rows, nulls, distinct = con.execute(
                f'SELECT count(*), count(*) - count("{c}"), count(DISTINCT "{c}") FROM \'{path}\''
            ).fetchone()
            r = got[(t, c)]
            assert (r.rows, r.nulls) == (rows, nulls)
            assert abs(r.approx_distinct - distinct) <= 0.1 * distinct
    assert len(got) == 26
