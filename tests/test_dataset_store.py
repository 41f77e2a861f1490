import os

import pytest

from sheetflow.sinks.dataset import DatasetStore


def test_versions_commit_in_order_and_survive_a_stale_hint(spark, work):
    store = DatasetStore(spark, work)
    assert store.current_version() is None
    for i in range(3):
        store.commit({"t": store.write_table("t", spark.range(i + 1))})
    assert store.current_version() == "000000000003"
    assert store.read("t").count() == 3
    # a stale hint (as if the process died after a commit, before updating it)
    store.fs.write_text(os.path.join(work, "_versions", "_latest"), "1", overwrite=True)
    assert store.current_version() == "000000000003"
    store.fs.delete(os.path.join(work, "_versions", "_latest"), recursive=False)
    assert store.current_version() == "000000000003"


def test_uncommitted_data_is_invisible(spark, work):
    store = DatasetStore(spark, work)
    store.commit({"t": store.write_table("t", spark.range(2))})
    store.write_table("t", spark.range(10))  # written, never committed
    assert store.read("t").count() == 2


def test_commit_keeps_other_tables_and_notes(spark, work):
    store = DatasetStore(spark, work)
    store.commit({"a": store.write_table("a", spark.range(1))}, note={"k": 1})
    store.commit({"b": store.write_table("b", spark.range(2))})
    assert set(store.tables()) == {"a", "b"}
    assert store.manifest()["note"]["k"] == 1


def test_half_written_record_is_no_version(spark, work):
    store = DatasetStore(spark, work)
    store.commit({"t": store.write_table("t", spark.range(2))})
    store.fs.write_text(f"{work}/_versions/000000000002.json", '{"tables": {"t"')
    assert store.read("t").count() == 2
    store.commit({"t": store.write_table("t", spark.range(5))})
    assert store.read("t").count() == 5
    assert not store.has_complete_version(("t", "other"))


def test_empty_record_alone_is_no_version(spark, work):
    store = DatasetStore(spark, work)
    store.fs.mkdirs(f"{work}/_versions")
    store.fs.write_text(f"{work}/_versions/000000000001.json", "")
    assert store.current_version() is None


def test_record_is_never_overwritten(spark, work):
    store = DatasetStore(spark, work)
    store.fs.publish_text(f"{work}/a.json", "1")
    with pytest.raises(Exception, match="exist"):
        store.fs.publish_text(f"{work}/a.json", "2")
    assert store.fs.read_text(f"{work}/a.json") == "1"
