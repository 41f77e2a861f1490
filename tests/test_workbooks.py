import datetime as dt
import os

import pytest

from sheetflow.plans import workbooks as wb
from sheetflow.sources import xlsx
from sheetflow.sources.csv import read_csv_text
from sheetflow.sources.workbooks import decode_workbooks, sheet_rows
from tests.xlsx_builder import workbook

# Made-up workbook content for the tests.
SHARED = ["id", "name", "  padded ", "café ☕"]
HEADER = {0: ("s", 0), 1: ("s", 1), 2: ("is", "when"), 3: ("is", "flag")}
ROWS = [
    (1, HEADER),
    (2, {0: ("n", 10), 1: ("s", 2), 2: ("d", 43831.5), 3: ("b", True)}),
    (4, {0: ("n", 2.5), 1: ("rich", ["ca", "fé"]), 3: ("b", False)}),
    (5, {0: ("f", "A2*2", 20, None), 1: ("e", "#N/A"), 27: ("is", "far")}),
    (6, {0: ("n", 7), 1: ("s", 3), 2: ("d", 43831), 3: ("f", "TRUE()", 1, "b")}),
]


def test_decoder_cell_rules():
    name, rows = xlsx.read_rows(workbook([("Things", ROWS)], SHARED))
    assert name == "Things"
    by_row = {n: cells for n, cells, _ in rows}
    assert set(by_row) == {1, 2, 4, 5, 6}
    assert by_row[1] == ["id", "name", "when", "flag"]
    assert by_row[2] == ["10", "  padded ", "2020-01-01 12:00:00", "TRUE"]
    assert by_row[4] == ["2.5", "café", None, "FALSE"]
    assert by_row[5][:2] == ["20", "#N/A"] and by_row[5][27] == "far" and len(by_row[5]) == 28
    assert by_row[6] == ["7", "café ☕", "2020-01-01 00:00:00", "TRUE"]


def test_both_date_systems_give_the_same_instant():
    when = dt.datetime(2021, 3, 4, 5, 6, 7)
    s1900 = (when - dt.datetime(1899, 12, 30)).total_seconds() / 86400
    s1904 = (when - dt.datetime(1904, 1, 1)).total_seconds() / 86400
    a = xlsx.read_rows(workbook([("S", [(1, {0: ("d", s1900)})])]))[1]
    b = xlsx.read_rows(workbook([("S", [(1, {0: ("d", s1904)})])], date1904=True))[1]
    assert a[0][1] == b[0][1] == ["2021-03-04 05:06:07"]


def test_first_sheet_only_and_unreadable_content():
    two = workbook([("Orders", [(1, {0: ("is", "first")})]), ("Other", [(1, {0: ("is", "second")})])])
    assert xlsx.read_rows(two)[1][0][1] == ["first"]
    good = workbook([("S", ROWS)], SHARED)
    for bad in (b"", good[: len(good) // 2], b"not a zip at all"):
        with pytest.raises(xlsx.UnreadableWorkbook):
            xlsx.read_rows(bad)


def _listing(spark, files):
    rows = [(i + 1, f"landing/{name}", dt.datetime(2024, 1, 1 + i), len(c), c) for i, (name, c) in enumerate(files)]
    return spark.createDataFrame(rows, "file_id bigint, path string, modified_ts timestamp_ntz, size_bytes bigint, content binary")


ORDERS_HEADER = {i: ("is", c) for i, c in enumerate(wb.EXPORT_HEADERS["Orders"])}
GEO_HEADER = {i: ("is", c) for i, c in enumerate(wb.EXPORT_HEADERS["Geo_lookup"])}


def _sample_files():
    # made-up workbooks, including deliberately truncated and empty content
    geo_rows = [(1, GEO_HEADER), (2, {0: ("is", "DE"), 1: ("is", "EMEA"), 2: ("is", "EUR")}),
                (3, {0: ("is", ""), 1: ("is", 'say "hi", ok'), 2: ("is", "two\nlines")}),
                (4, {0: ("is", " NA "), 2: ("is", "USD")})]
    return [
        ("geo.xlsx", workbook([("Geo_lookup", geo_rows)])),
        ("geo_header_only.xlsx", workbook([("Geo_lookup", [(1, GEO_HEADER)])])),
        ("orders_bad_header.xlsx", workbook([("Orders", [(1, {0: ("is", "ID")})])])),
        ("unknown_kind.xlsx", workbook([("Sheet1", [(1, GEO_HEADER)])])),
        ("broken.xlsx", b"PK\x03\x04 truncated"),
        ("empty.xlsx", b""),
        ("orders.xlsx", workbook([("Orders", [(1, ORDERS_HEADER), (2, {0: ("n", 1), 6: ("n", 9.5)})])])),
    ]


def test_quarantine_and_typed(spark):
    listing = _listing(spark, _sample_files())
    decoded = decode_workbooks(listing, expected=wb.EXPORT_HEADERS)
    from sheetflow.sources.workbooks import file_status

    status = wb.quarantine_reasons(file_status(decoded))
    reasons = {r.path.split("/")[-1]: r.reason for r in status.collect()}
    assert reasons == {
        "geo.xlsx": None, "geo_header_only.xlsx": None, "orders_bad_header.xlsx": "header_mismatch",
        "unknown_kind.xlsx": "header_mismatch", "broken.xlsx": "unreadable", "empty.xlsx": "unreadable",
        "orders.xlsx": None,
    }
    typed = {(r.file_id, r.column_name): (r.non_empty, r.inferred_type) for r in wb.infer_types(decoded).collect()}
    assert typed[(7, "id")] == (1, "bigint")
    assert typed[(7, "usd_price")] == (1, "double")
    assert typed[(7, "currency")] == (0, "string")
    assert typed[(1, "country")] == (3, "string")
    assert sheet_rows(decoded).filter("file_id = 1").count() == 4


def test_staging_round_trip(spark, work):
    listing = _listing(spark, _sample_files())
    report = {r.path.split("/")[-1]: (r.export_kind, r.staged_rows) for r in wb.stage_files(spark, listing, work).collect()}
    assert report == {"geo.xlsx": ("Geo_lookup", 3), "geo_header_only.xlsx": ("Geo_lookup", 0), "orders.xlsx": ("Orders", 1)}
    run = os.path.join(work, "files", sorted(os.listdir(os.path.join(work, "files")))[0])
    geo = read_csv_text(spark, os.path.join(run, "Geo_lookup"))
    got = sorted(tuple(r) for r in geo.select("country", "region", "currency").collect())
    assert got == sorted([("DE", "EMEA", "EUR"), ("", 'say "hi", ok', "two\nlines"), (" NA ", None, "USD")])
    header_only = os.path.join(run, "Geo_lookup", "file_id=2")
    assert [f for f in os.listdir(header_only) if f.endswith(".csv")]
    manifest = wb.staged_manifest(spark, work)
    assert manifest.count() == 3


def test_restart_modes_stage_only_what_is_needed(spark, work):
    files = _sample_files()
    first = _listing(spark, files[:2])
    wb.stage_files(spark, first, work)
    manifest = wb.staged_manifest(spark, work)
    everything = _listing(spark, files)
    again = wb.stage_files(spark, everything, work, mode="skip_existing", manifest=manifest)
    assert {r.path.split("/")[-1] for r in again.collect()} == {"orders.xlsx"}
    assert wb.staged_manifest(spark, work).count() == 3


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_scan_of_real_listing(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    scan = wb.workbook_scan(spark, folder)
    assert scan.select("file_id", "row_number").distinct().count() == scan.count()
    quarantined = {r.file_id for r in wb.workbook_quarantine(spark, folder).collect()}
    readable = {r.file_id for r in scan.select("file_id").distinct().collect()}
    assert readable  # at least some workbooks decode
    typed = wb.workbook_scan_typed(spark, folder)
    assert typed.select("file_id").distinct().count() == len(readable)
    assert quarantined is not None


def test_scan_equals_a_direct_decode(spark, medium):
    import pyarrow.parquet as pq

    expected = {}
    for row in pq.read_table(os.path.join(medium, "workbook_files.parquet")).to_pylist():
        try:
            name, rows = xlsx.read_rows(row["content"])
        except xlsx.UnreadableWorkbook:
            continue
        for n, cells, _ in rows:
            expected[(row["file_id"], n)] = (row["path"], name, cells)
    got = {(r.file_id, r.row_number): (r.path, r.sheet_name, list(r.cells))
           for r in wb.workbook_scan(spark, medium).collect()}
    assert got == expected


def test_changed_only_restages_edited_files(spark, work):
    files = _sample_files()
    first = _listing(spark, files)
    wb.stage_files(spark, first, work)
    manifest = wb.staged_manifest(spark, work)
    # the geo workbook is uploaded again: same path, newer time, different bytes (made-up edit)
    edited = workbook([("Geo_lookup", [(1, GEO_HEADER), (2, {0: ("is", "FR"), 1: ("is", "EMEA"), 2: ("is", "EUR")})])])
    rows = [(i + 1, f"landing/{n}", dt.datetime(2024, 1, 1 + i), len(c), c) for i, (n, c) in enumerate(files)]
    rows.append((100, "landing/geo.xlsx", dt.datetime(2024, 6, 1), len(edited), edited))
    listing = spark.createDataFrame(
        rows, "file_id bigint, path string, modified_ts timestamp_ntz, size_bytes bigint, content binary"
    )
    report = wb.stage_files(spark, listing, work, mode="changed_only", manifest=manifest).collect()
    assert [(r.file_id, r.staged_rows) for r in report] == [(100, 1)]
    current = {r.source_path: r.row_count for r in wb.staged_manifest(spark, work).collect()}
    assert current["landing/geo.xlsx"] == 1 and len(current) == 3


def test_typed_quarantine_and_staging_match_a_direct_decode(spark, data_root, work):
    import pyarrow.parquet as pq

    folder = os.path.join(data_root, "sf0.1")
    files = pq.read_table(os.path.join(folder, "workbook_files.parquet")).to_pylist()
    types, reasons, staged, latest = {}, {}, {}, {}
    for f in files:
        best = latest.get(f["path"])
        if best is None or (f["modified_ts"], f["file_id"]) > (best["modified_ts"], best["file_id"]):
            latest[f["path"]] = f
    for f in files:
        try:
            name, rows = xlsx.read_rows(f["content"])
        except xlsx.UnreadableWorkbook:
            reasons[f["file_id"]] = "unreadable"
            continue
        header = rows[0][1] if rows else []
        if wb.EXPORT_HEADERS.get(name) != header:
            reasons[f["file_id"]] = "header_mismatch"
        elif latest[f["path"]]["file_id"] == f["file_id"]:
            staged[f["file_id"]] = (name, len(rows) - 1)
        for pos, col in enumerate(header):
            if col is None:
                continue
            kinds = [r[2][pos] for r in rows[1:] if pos < len(r[1]) and r[1][pos] is not None]
            if not kinds:
                t = "string"
            elif all(k == "date" for k in kinds):
                t = "timestamp"
            elif all(k == "int" for k in kinds):
                t = "bigint"
            elif all(k in ("int", "float") for k in kinds):
                t = "double"
            elif all(k == "bool" for k in kinds):
                t = "boolean"
            else:
                t = "string"
            types[(f["file_id"], pos + 1)] = (col, len(kinds), t)
    got_types = {(r.file_id, r.position): (r.column_name, r.non_empty, r.inferred_type)
                 for r in wb.workbook_scan_typed(spark, folder).collect()}
    assert got_types == types
    got_reasons = {r.file_id: r.reason for r in wb.workbook_quarantine(spark, folder).collect()}
    assert got_reasons == reasons
    report = {r.file_id: (r.export_kind, r.staged_rows) for r in wb.stage_workbooks(spark, folder, work).collect()}
    assert report == staged


def test_landing_folder_listing_decodes(spark, tmp_path):
    from sheetflow.sources.workbooks import list_workbooks

    landing = tmp_path / "landing" / "2024-01"
    landing.mkdir(parents=True)
    for name, content in _sample_files():
        (landing / name).write_bytes(content)
    (landing / "notes.txt").write_text("not a workbook")
    listing = list_workbooks(spark, str(tmp_path / "landing"))
    assert listing.count() == len(_sample_files())
    assert listing.select("file_id").distinct().count() == len(_sample_files())
    rows = sheet_rows(decode_workbooks(listing)).collect()
    by_name = {}
    for r in rows:
        by_name.setdefault(r.path.rsplit("/", 1)[-1], []).append(r.row_number)
    assert sorted(by_name["geo.xlsx"]) == [1, 2, 3, 4]
    assert "broken.xlsx" not in by_name and "empty.xlsx" not in by_name
    from sheetflow.sources.workbooks import file_status

    reasons = {r.path.rsplit("/", 1)[-1]: r.reason
               for r in wb.quarantine_reasons(file_status(decode_workbooks(listing, expected=wb.EXPORT_HEADERS))).collect()}
    assert reasons["empty.xlsx"] == "unreadable" and reasons["broken.xlsx"] == "unreadable"


def test_typed_export_infers_over_all_files_of_a_kind(spark):
    # made-up order rows spread over two workbooks
    a = workbook([("Orders", [(1, ORDERS_HEADER),
                              (2, {0: ("n", 1), 1: ("is", "c1"), 3: ("d", 43831.25), 5: ("n", 9.5), 6: ("n", 10)})])])
    b = workbook([("Orders", [(1, ORDERS_HEADER),
                              (2, {0: ("n", 2), 1: ("n", 5), 3: ("d", 43832), 5: ("n", 3), 6: ("is", "n/a")})])])
    decoded = decode_workbooks(_listing(spark, [("a.xlsx", a), ("b.xlsx", b)]), expected=wb.EXPORT_HEADERS)
    typed = wb.typed_export(decoded, "Orders")
    kinds = dict(typed.dtypes)
    assert kinds["id"] == "bigint" and kinds["purchase_ts"] == "timestamp_ntz"
    assert kinds["local_price"] == "double" and kinds["customer_id"] == "string"
    assert kinds["usd_price"] == "string"  # one text cell makes the column text
    rows = sorted(typed.collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == [1, 2]
    assert rows[0].purchase_ts == dt.datetime(2020, 1, 1, 6, 0) and rows[1].local_price == 3.0
    given = wb.typed_export(decoded, "Orders", types={"id": "string"})
    assert dict(given.dtypes)["id"] == "string"


def test_escaped_control_characters_are_decoded():
    # made-up text: a carriage return and a literal "_x" sequence as spreadsheets encode them
    content = workbook([("S", [(1, {0: ("is", "a_x000D_b"), 1: ("is", "keep _x005F_x0041_ literal")})])])
    assert xlsx.read_rows(content)[1][0][1] == ["a\rb", "keep _x0041_ literal"]


def test_staged_csv_reads_back_exactly(spark, data_root, work):
    """Every staged record of every kind equals the decoded workbook row it came from."""
    from collections import Counter

    import pyarrow.parquet as pq

    from sheetflow.sources.csv import read_csv_text

    folder = os.path.join(data_root, "sf0.1")
    files = pq.read_table(os.path.join(folder, "workbook_files.parquet")).to_pylist()
    latest = {}
    for f in files:
        best = latest.get(f["path"])
        if best is None or (f["modified_ts"], f["file_id"]) > (best["modified_ts"], best["file_id"]):
            latest[f["path"]] = f
    expected = {kind: Counter() for kind in wb.EXPORT_HEADERS}
    for f in latest.values():
        try:
            name, rows = xlsx.read_rows(f["content"])
        except xlsx.UnreadableWorkbook:
            continue
        if wb.EXPORT_HEADERS.get(name) != (rows[0][1] if rows else None):
            continue
        width = len(wb.EXPORT_HEADERS[name])
        for _, cells, _ in rows[1:]:
            expected[name][(f["file_id"],) + tuple(cells[i] if i < len(cells) else None for i in range(width))] += 1
    _, _, run = wb.stage_batch(spark, spark.read.parquet(os.path.join(folder, "workbook_files.parquet")), work)
    for kind, cols in wb.EXPORT_HEADERS.items():
        if not expected[kind]:
            continue
        back = read_csv_text(spark, os.path.join(run, kind), columns=cols)
        got = Counter(tuple(r) for r in back.select("file_id", *cols).collect())
        assert got == expected[kind], kind
