import pytest
from pyspark.sql import functions as F

from sheetflow.plans import publish as pub
from sheetflow.sinks import jdbc
from sheetflow.sinks.dataset import DatasetStore
from sheetflow.sinks.keyed import ParquetTarget
from sheetflow.sources.exports import read_exports
from tests.oracle import assert_same


def test_keep_existing_skips_a_complete_version(spark, medium, small, work):
    first = sorted(map(tuple, pub.extract_publish_keep_existing(spark, medium, work).collect()))
    store = DatasetStore(spark, work)
    version = store.current_version()
    again = sorted(map(tuple, pub.extract_publish_keep_existing(spark, small, work).collect()))
    assert again == first and store.current_version() == version


def test_incomplete_version_is_ignored(spark, medium, work):
    store = DatasetStore(spark, work)
    # a stopped run: table data written, never committed
    store.write_table("orders", spark.range(3).withColumnRenamed("id", "order_id"))
    assert not store.has_complete_version()
    assert_same(pub.extract_publish_keep_existing(spark, medium, work), medium, pub.EXTRACT_PUBLISH_SQL)


def test_database_overwrite_matches_sql(spark, medium, work):
    assert_same(pub.database_overwrite(spark, medium, work), medium, pub.DATABASE_OVERWRITE_SQL)
    target = ParquetTarget(spark, work)
    assert set(target.definitions()) == {"orders", "customers", "products"}
    assert target.definitions()["orders"].primary_key == ("index",)
    # a second overwrite replaces every row
    assert_same(pub.database_overwrite(spark, medium, work), medium, pub.DATABASE_OVERWRITE_SQL)


def test_database_sync_matches_sql(spark, medium, work):
    assert_same(pub.database_sync(spark, medium, work), medium, pub.DATABASE_SYNC_SQL)
    target = ParquetTarget(spark, work)
    customers = target.read("customers")
    assert "crm_segment" in customers.columns
    assert customers.select("customer_id").distinct().count() == customers.count()


def test_database_sync_refuses_bad_source_and_changes_nothing(spark, medium, work):
    target = ParquetTarget(spark, work)
    pub.database_sync(spark, medium, work)
    before = target.store.current_version()
    sources, _, cached = pub.database_sources(read_exports(spark, medium, pub._SALES), withhold_repeats=False)
    broken = [(d, df.limit(0)) if d.name == "products" else (d, df) for d, df in sources]
    with pytest.raises(ValueError):
        target.sync(broken)
    assert target.store.current_version() == before
    for df in cached:
        df.unpersist()


def test_failed_quarantine_leaves_the_tables_unchanged(spark, small, work):
    target = ParquetTarget(spark, work)
    pub.database_sync(spark, small, work)
    before = target.store.current_version()
    sources, quarantine, _ = pub.database_sources(read_exports(spark, small, pub._SALES), withhold_repeats=False)
    broken = quarantine.withColumn("row", F.raise_error(F.lit("made up for the test")).cast("string"))
    with pytest.raises(Exception, match="made up for the test"):
        target.sync(sources, beside={"quarantine": broken})
    assert target.store.current_version() == before


def test_jdbc_statements_quote_and_key():
    from sheetflow.plans.sales import ORDERS_DB, PRODUCTS_DB

    ddl = jdbc.create_table_sql(ORDERS_DB)
    assert ddl.startswith('CREATE TABLE IF NOT EXISTS "orders" ("index" BIGINT NOT NULL')
    assert ddl.endswith('PRIMARY KEY ("index"))')
    assert '"local_price" NUMERIC(10, 2)' in ddl
    up = jdbc.upsert_sql(PRODUCTS_DB, "stage")
    assert 'ON CONFLICT ("product_id") DO UPDATE SET "product_name" = EXCLUDED."product_name"' in up
    assert jdbc.quote('we"ird') == '"we""ird"'
    assert "NOT EXISTS" in jdbc.delete_stale_sql(PRODUCTS_DB, "stage")
    preds = jdbc.hash_predicates("customer_id", 4)
    assert len(preds) == 4 and preds[3].endswith("4) = 3") and 'hashtext(CAST("customer_id" AS TEXT))' in preds[0]
