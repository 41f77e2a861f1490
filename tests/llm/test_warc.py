import gzip

from pyspark.sql import functions as F

from sheetflow.llm import warc
from sheetflow.session import HadoopFS


def pages(spark):
    big = "<p>ä</p>" * 100
    rows = [(5, "http://a/ b", big), (2, "http://b", big), (9, None, big), (3, "http://c", "short"), (4, "http://d", "short"), (6, "http://e", None),
            (7, "http://f", "x" * (17 << 20)), (None, "http://g", "y" * 200)]
    return spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("first", F.lit("clash"))


def test_archives_round_trip(spark, work):
    warc.write_archives(warc.with_revisits(pages(spark)), f"{work}/w")
    found = {r.record_id: r for r in warc.read_archives(spark, f"{work}/w").collect()}
    assert len(found) == 8 and not any(r.problem for r in found.values())
    assert {k for k, r in found.items() if r.record_type == "revisit"} == {"5", "9"} and found["9"].refers_to == "2"
    want = {None if r.page_id is None else str(r.page_id): (r.html or "").encode() for r in pages(spark).collect()}
    assert all(r.payload_bytes == len(want[k]) for k, r in found.items())
    assert all(bytes(r.payload) == want[k] for k, r in found.items() if r.record_type == "response")


def test_files_are_plain_gzip_and_damage_stays_local(spark, work):
    small = pages(spark).where("page_id in (2, 3, 4)").coalesce(1)
    warc.write_archives(warc.with_revisits(small).coalesce(1), f"{work}/w")
    (path,) = [p for p in HadoopFS(spark, work).glob(f"{work}/w/*/part-*")]
    data = open(path.removeprefix("file:"), "rb").read()
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == 3
    at = data.find(b"\x1f\x8b\x08", 10)
    rows = [warc.parse(*m) for m in warc._members(data[: at - 20] + b"\x55" * 5 + data[at - 15 :])]
    assert [bool(r["problem"]) for r in rows] == [True, False, False]


def test_no_pages(spark, work):
    warc.write_archives(warc.with_revisits(pages(spark).limit(0)), f"{work}/w")
    assert warc.read_archives(spark, f"{work}/w").count() == 0


def test_files_are_bounded_by_bytes(spark, work):
    """Pages of 3 MB that do not compress well, made up for the test."""
    noise = "concat_ws('', transform(sequence(1, 50000), i -> sha2(concat(id, ' ', i), 256)))"
    pages = spark.range(0, 22, 1, 1).selectExpr("id AS page_id", "'http://a' AS url", f"{noise} AS html")
    warc.write_archives(warc.with_revisits(pages).coalesce(1), f"{work}/w")
    sizes = [f.length for f in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{work}/w").select("length").collect()]
    assert len(sizes) > 1 and max(sizes) < warc.FILE_BYTES + (3 << 20)
    found = warc.read_archives(spark, f"{work}/w")
    assert found.where("problem is null and sha2(payload, 256) = payload_digest").count() == 22
