import pytest

from sheetflow.plans import models
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job, sql",
    [
        (models.orders_model, models.ORDERS_MODEL_SQL),
        (models.customers_model, models.CUSTOMERS_MODEL_SQL),
        (models.customers_model_notebook, models.CUSTOMERS_MODEL_NOTEBOOK_SQL),
        (models.products_model, models.PRODUCTS_MODEL_SQL),
        (models.orders_indexed, models.ORDERS_INDEXED_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_model_matches_sql(spark, medium, job, sql):
    assert_same(job(spark, medium), medium, sql)


def test_preview_head(spark, medium):
    rows = models.preview_head(spark, medium).collect()
    assert len(rows) == 5
    full = models.orders_indexed(spark, medium).filter("index < 5").orderBy("index").collect()
    assert [tuple(r)[1:] for r in full] == [tuple(r) for r in rows]
