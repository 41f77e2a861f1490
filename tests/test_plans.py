"""Plan checks: built-in expressions only, pruned scans."""

import pytest

from sheetflow.plans import conversions, customer_sync, models, quality, staging_manifest


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PURE_JOBS = [
    models.orders_model, models.customers_model, models.products_model, models.orders_indexed,
    conversions.cast_decimal, conversions.price_cast_failures, quality.check_constraints,
    quality.duplicate_summary, quality.orphan_order_refs, quality.last_row_per_key,
    customer_sync.sync_change_set, customer_sync.upsert_customers, staging_manifest.stage_changed_only,
]


@pytest.mark.parametrize("job", PURE_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, small, job):
    plan = _plan(job(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(customer_sync.target_key_scan(spark, small))
    assert "ReadSchema: struct<customer_id:string>" in plan or "struct<customer_id:string>" in plan
    plan = _plan(quality.orphan_order_refs(spark, small))
    assert "purchase_ts" not in plan and "local_price" not in plan
