import os

from sheetflow import cli
from sheetflow.plans import models


def test_resolve_names_jobs():
    assert cli.resolve("models.orders_model") is models.orders_model


def test_run_writes_the_result(spark, small, work):
    out = os.path.join(work, "orders")
    cli.main(["models.orders_model", small, out])
    assert spark.read.parquet(out).count() == models.orders_model(spark, small).count()
