import os

import pytest

from sheetflow.plans import files, models
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job, sql",
    [
        (files.csv_roundtrip, files.CSV_ROUNDTRIP_SQL),
        (files.csv_load_typed, files.CSV_LOAD_TYPED_SQL),
        (files.csv_export_named, models.CUSTOMERS_MODEL_SQL),
        (files.insert_rows, files.INSERT_ROWS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_job_matches_sql(spark, medium, work, job, sql):
    assert_same(job(spark, medium, work), medium, sql)


def test_odd_rows_survive_csv(spark, data_root, work):
    odd = os.path.join(data_root, "odd")
    assert_same(files.csv_roundtrip(spark, odd, work), odd, files.CSV_ROUNDTRIP_SQL)


def test_named_export_is_one_ordered_file(spark, medium, work):
    files.csv_export_named(spark, medium, work)
    folder = os.path.join(work, "customers.csv")
    data = [f for f in os.listdir(folder) if not f.startswith((".", "_"))]
    assert data == ["customers.csv"]
    back = files.read_csv_text(spark, os.path.join(folder, "customers.csv"))
    ids = [r.customer_id for r in back.collect()]
    assert ids == sorted(ids, key=lambda x: (x is not None, x))


def test_typed_load_reports_rejects(spark, medium, work):
    loaded = files.csv_load_typed(spark, medium, work)
    rejected = spark.read.parquet(os.path.join(work, "rejected"))
    assert loaded.count() > 0 and rejected.count() > 0
    assert {r.column_name for r in rejected.collect()} == {"price_USD"}


def test_workbooks_to_extract_publishes_staged_rows(spark, medium, work):
    stats = {r.table_name: r for r in files.workbooks_to_extract(spark, medium, work).collect()}
    assert set(stats) == {"orders", "customers", "products"}
    kinds = {r.export_kind for r in spark.read.parquet(*[
        os.path.join(root, d, "_report") for root, dirs, _ in os.walk(os.path.join(work, "staging", "files"))
        for d in dirs if os.path.exists(os.path.join(root, d, "_report"))
    ]).collect()}
    assert (stats["orders"].row_count > 0) == ("Orders" in kinds)
    assert (stats["customers"].row_count > 0) == ("Customers" in kinds)
    assert (stats["products"].row_count > 0) == ("Products" in kinds)


def test_workbooks_to_extract_equals_extract_of_decoded_exports(spark, data_root, work, tmp_path_factory):
    """The CSV staging hop loses nothing: same result as publishing directly decoded exports."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    from sheetflow.plans import publish
    from sheetflow.plans.workbooks import EXPORT_HEADERS, EXPORT_TABLES
    from sheetflow.sources import xlsx

    folder = os.path.join(data_root, "sf0.1")
    files = pq.read_table(os.path.join(folder, "workbook_files.parquet")).to_pylist()
    latest = {}
    for f in files:
        best = latest.get(f["path"])
        if best is None or (f["modified_ts"], f["file_id"]) > (best["modified_ts"], best["file_id"]):
            latest[f["path"]] = f
    exports = {kind: [] for kind in EXPORT_HEADERS}
    for f in latest.values():
        try:
            name, rows = xlsx.read_rows(f["content"])
        except xlsx.UnreadableWorkbook:
            continue
        if name not in EXPORT_HEADERS or not rows or rows[0][1] != EXPORT_HEADERS[name]:
            continue
        width = len(EXPORT_HEADERS[name])
        for _, cells, _ in rows[1:]:
            exports[name].append([(cells[i] if i < len(cells) else None) for i in range(width)])
    direct = str(tmp_path_factory.mktemp("decoded"))
    for kind, records in exports.items():
        cols = EXPORT_HEADERS[kind]
        table = pa.table({c: pa.array([r[i] for r in records], pa.string()) for i, c in enumerate(cols)})
        pq.write_table(table, os.path.join(direct, EXPORT_TABLES[kind] + ".parquet"))
    expected = sorted(map(tuple, publish.extract_publish(spark, direct, os.path.join(work, "direct")).collect()))
    got = sorted(map(tuple, files_job(spark, folder, os.path.join(work, "staged")).collect()))
    assert got == expected


def files_job(spark, folder, location):
    return files.workbooks_to_extract(spark, folder, location)


def test_typed_load_binds_by_position_not_by_name(spark, work):
    from sheetflow.plans.sales import PRODUCTS_EXTRACT
    from sheetflow.sinks.csv import write_csv
    from sheetflow.sources.csv import load_csv_typed

    # made-up rows under a header whose names match nothing in the definition
    df = spark.createDataFrame(
        [("p1", "Pad", "mice", 'a, "b"\nc', " 49 "), ("NULL", None, "x", "", "12.5"), ("p3", "", "y", "s", "NULL")],
        "c1 string, c2 string, c3 string, c4 string, c5 string",
    )
    path = os.path.join(work, "products_csv")
    write_csv(df, path, null_token="NULL")
    loaded, rejected = load_csv_typed(spark, path, PRODUCTS_EXTRACT, null_token="NULL")
    assert loaded.columns == PRODUCTS_EXTRACT.names
    assert sorted(map(tuple, loaded.collect()), key=str) == sorted(
        [("p1", "Pad", "mice", 'a, "b"\nc', 49), ("p3", "", "y", "s", None)], key=str
    )
    assert [(r.product_id, r.column_name) for r in rejected.collect()] == [(None, "price_USD")]
