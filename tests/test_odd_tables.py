"""The jobs on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from sheetflow.plans import conversions as conv
from sheetflow.plans import customer_sync as cs
from sheetflow.plans import models, publish, quality
from sheetflow.plans import staging_manifest as sm
from tests.oracle import assert_same

CASES = [
    (models.orders_model, models.ORDERS_MODEL_SQL),
    (models.customers_model, models.CUSTOMERS_MODEL_SQL),
    (models.customers_model_notebook, models.CUSTOMERS_MODEL_NOTEBOOK_SQL),
    (models.products_model, models.PRODUCTS_MODEL_SQL),
    (models.orders_indexed, models.ORDERS_INDEXED_SQL),
    (conv.cast_decimal, conv.CAST_DECIMAL_SQL),
    (conv.cast_integer, conv.CAST_INTEGER_SQL),
    (conv.price_cast_failures, conv.PRICE_CAST_FAILURES_SQL),
    (conv.null_tokens, conv.NULL_TOKENS_SQL),
    (conv.nan_to_null, conv.NAN_TO_NULL_SQL),
    (quality.orphan_order_refs, quality.ORPHAN_ORDER_REFS_SQL),
    (quality.status_fanout, quality.STATUS_FANOUT_SQL),
    (quality.unmatched_country_codes, quality.UNMATCHED_COUNTRY_CODES_SQL),
    (quality.orphan_status_rows, quality.ORPHAN_STATUS_ROWS_SQL),
    (quality.check_constraints, quality.CHECK_CONSTRAINTS_SQL),
    (quality.quarantine_orders, quality.QUARANTINE_ORDERS_SQL),
    (quality.table_profile, quality.TABLE_PROFILE_SQL),
    (cs.stale_keys, cs.STALE_KEYS_SQL),
    (cs.delete_stale, cs.DELETE_STALE_SQL),
    (sm.stage_changed_only, sm.STAGE_CHANGED_ONLY_SQL),
    (sm.stale_staged_files, sm.STALE_STAGED_FILES_SQL),
    (publish.extract_publish, publish.EXTRACT_PUBLISH_SQL),
    (publish.database_overwrite, publish.DATABASE_OVERWRITE_SQL),
    (publish.database_sync, publish.DATABASE_SYNC_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_odd_tables_match_sql(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), odd, sql)
