"""Web archives: WARC files written by Spark's file writers and read back record by record.

Each record is a gzip member of its own, so a reader can start at any record. Spark's text writer
puts the members into files, which gives the same commit as any other table, on any file system that
Spark can write. It ends every row with a separator. A gzip member ends with its length in four
bytes, low byte first, so its last byte is zero unless the record has 16 MiB or more: that zero is
left off and written as the separator. After a larger record the zero is padding between members.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Shorter payloads are stored each time, since a reference would save nothing.
LEAST_REVISIT_BYTES = 100
#: A task begins a new file once one has so many bytes, so that readers can hold a file.
FILE_BYTES = 32 << 20
#: Bytes of records that a task hands on at a time.
BATCH_BYTES = 8 << 20
#: Compressed bytes fed to the decompressor at a time.
FEED = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_START = b"\x1f\x8b\x08"
READ_SCHEMA = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("url", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("problem", pa.string())])
READ_DDL = ("record_id string, record_type string, refers_to string, url string, payload_bytes long, "
            "payload_digest string, payload binary, problem string")


def with_revisits(pages: DataFrame, id_col: str = "page_id", text_col: str = "html", url_col: str = "url") -> DataFrame:
    """Pages as records: ``record_id, url, payload, payload_digest, refers_to``.

    Of pages with equal payloads of LEAST_REVISIT_BYTES or more, that with the smallest id keeps its
    payload and the others refer to it. Rows that share the smallest id all keep theirs. A null text
    is an empty payload; a page with a null id never refers to another.
    """
    payload = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    records = pages.select(F.col(id_col).alias("record_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    records = records.withColumn("payload_digest", F.sha2("payload", 256))
    long = F.octet_length("payload") >= LEAST_REVISIT_BYTES
    first = records.where(long).groupBy("payload_digest").agg(F.min("record_id").alias("first"), F.count("*").alias("n"))
    joined = records.join(first.where("n > 1"), "payload_digest", "left")
    return joined.withColumn("refers_to", F.when(F.col("first") < F.col("record_id"), F.col("first"))).drop("first", "n")


def record(record_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One gzip member with an HTTP response, or with only its head if it refers to another record."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if record_id is None else record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(url.split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return b"".join(map(packer.compress, (b"WARC/1.1\r\n", lines.encode(), b"\r\n", block, b"\r\n\r\n"))) + packer.flush()


def write_archives(records: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes records as ``with_revisits`` gives them to a new folder of archive files.

    Files lie in a folder for each ``volume``: the first FILE_BYTES of every task, the next, and so on. Only
    the last record of a file may go beyond them.
    """

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        handed_on = lambda rows: pa.Table.from_pylist(rows, schema).combine_chunks().to_batches()
        volume, size = 0, 0
        for batch in batches:
            made, held = [], 0
            for row in zip(*(batch.column(c) for c in order), strict=True):
                member = record(*(cell.as_py() for cell in row), date).removesuffix(b"\0")
                made.append({"volume": volume, "member": member})
                held, size = held + len(member), size + len(member) + 1
                if size >= FILE_BYTES:
                    volume, size = volume + 1, 0
                if held >= BATCH_BYTES:
                    yield from handed_on(made)
                    made, held = [], 0
            yield from handed_on(made)

    order = ["record_id", "url", "payload", "payload_digest", "refers_to"]
    schema = pa.schema([("volume", pa.int32()), ("member", pa.binary())])
    packed = records.select(order).mapInArrow(members, "volume int, member binary")
    packed.select("volume", F.col("member").cast("string")).write.option("lineSep", "\0").partitionBy("volume").text(path)


def _members(data: bytes) -> Iterator[tuple[bytes, str | None]]:
    """The content of each gzip member in turn, and what is wrong with it.

    After damage, reading goes on where the next member begins.
    """
    view, at = memoryview(data), 0
    while at < len(data):
        if not data[at]:  # padding
            at += 1
            continue
        unpacker, parts, begin, problem = zlib.decompressobj(31), [], at, None
        try:
            while not unpacker.eof and at < len(data):
                piece = view[at : at + FEED]
                parts.append(unpacker.decompress(piece))
                at += len(piece) - len(unpacker.unused_data)
            if not unpacker.eof:
                problem = "the member is cut off"
        except zlib.error as error:
            problem = str(error)
        if problem:
            at = data.find(GZIP_START, begin + 1)
            at = len(data) if at < 0 else at
        yield b"".join(parts), problem


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse(content: bytes, problem: str | None = None) -> dict:
    """A record's fields from its unpacked bytes, framed by their stated lengths and checked by digest."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = fields.get("content-length", "")
    name = lambda key: fields[key].removeprefix("<urn:page:").removesuffix(">") if key in fields else None
    row = {"record_id": name("warc-record-id") or None, "record_type": fields.get("warc-type"), "refers_to": name("warc-refers-to"),
           "url": fields.get("warc-target-uri"), "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
           "payload_bytes": None, "payload": None, "problem": problem}
    if problem:
        return row
    if not head.startswith(b"WARC/") or not length.isdecimal() or rest[int(length):] != b"\r\n\r\n":
        return row | {"problem": "the record's length is wrong"}
    block = rest[: int(length)]
    if fields.get("warc-block-digest") != f"sha256:{hashlib.sha256(block).hexdigest()}":
        return row | {"problem": "the block digest differs"}
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = int(_fields(http).get("content-length", -1))
    if row["record_type"] == "revisit":
        return row | {"payload_bytes": stated}
    if len(payload) != stated or hashlib.sha256(payload).hexdigest() != row["payload_digest"]:
        return row | {"problem": "the payload digest differs"}
    return row | {"payload_bytes": stated, "payload": payload}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archive files in a folder, each file read from its first byte to its last.

    ``payload`` is null for revisits. A record that is cut off, damaged or fails a digest has the
    reason in ``problem`` and no payload; the records after it are still read.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                held, size = [], 0
                for unpacked, problem in _members(content.as_py()):
                    held.append(parse(unpacked, problem))
                    size += len(unpacked)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, READ_SCHEMA)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, READ_SCHEMA)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.where("length > 0").select("content").mapInArrow(rows, READ_DDL)
