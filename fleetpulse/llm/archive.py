"""Web pages as WARC archives.

Pages are sorted by id over all tasks, each record is compressed on its own, and a file ends once
its compressed size reaches a limit. Headers and digests are made anew from the page. Pages with equal
content are stored once: all but the one with the lowest id become revisit records that name it.
Records depend on the pages alone; where one file ends and the next begins also on how many tasks write.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import filesets
from fleetpulse.llm.tables import table
from fleetpulse.session import shared_scratch

FILE_BYTES = 1 << 30
REVISIT_BYTES = 0
"""Equal pages of fewer bytes than this are all stored in full."""
DATE = "1970-01-01T00:00:00Z"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FILES = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("staged", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])


class Record(NamedTuple):
    """A page as an archive holds it. A revisit has no payload of its own."""

    page_id: int
    kind: str
    digest: str
    payload_bytes: int
    refers_to: int | None
    payload: bytes | None


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    lines = [f"{name}: {value}\r\n" for name, value in [*headers, ("Content-Length", str(len(block)))]]
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    data = b"WARC/1.1\r\n" + "".join(lines).encode() + b"\r\n" + block + b"\r\n\r\n"
    return deflate.compress(data) + deflate.flush()


def page_record(page_id: int, url: str | None, html: str | None, first: int | None, date: str = DATE) -> bytes:
    """One compressed record: the page, or a reference to page ``first``, which has the same content.
    Without a url, the record's own name stands in for it."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if first is None else http
    headers = [
        ("WARC-Type", "response" if first is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else f"urn:page:{page_id}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
        ("WARC-Block-Digest", f"sha1:{digest(block)}"),
    ]
    if first is not None:
        headers += [("WARC-Profile", _REVISIT), ("WARC-Refers-To", f"<urn:page:{first}>")]
    return _record(headers, block)


def read_records(stream) -> Iterator[Record]:
    """The pages of one archive file, with their digests checked."""
    with gzip.GzipFile(fileobj=stream) as data:
        while line := data.readline():
            if line.strip() != b"WARC/1.1":
                raise ValueError("not a WARC record")
            headers = {}
            while (line := data.readline().strip()):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            block = data.read(int(headers["Content-Length"]))
            data.read(4)
            if headers["WARC-Type"] == "warcinfo":
                continue
            http, _, payload = block.partition(b"\r\n\r\n")
            revisit = headers["WARC-Type"] == "revisit"
            own = headers["WARC-Payload-Digest"].removeprefix("sha1:")
            if headers["WARC-Block-Digest"] != f"sha1:{digest(block)}" or not revisit and own != digest(payload):
                raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
            number = lambda name: int(headers[name].removeprefix("<urn:page:").removesuffix(">"))
            yield Record(
                number("WARC-Record-ID"),
                headers["WARC-Type"],
                own,
                int(http.rpartition(b"Content-Length: ")[2]),
                number("WARC-Refers-To") if revisit else None,
                None if revisit else payload,
            )


def _write(folder: str, most: int):
    """Write a sorted partition. A row with ``print`` announces that a page with its id and this hash of
    its content, which comes next, repeats page ``first``."""
    about = _record(
        [("WARC-Type", "warcinfo"), ("WARC-Record-ID", "<urn:archive:pages>"), ("WARC-Date", DATE), ("Content-Type", "application/warc-fields")],
        b"format: WARC File Format 1.1\r\n",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, file, records, size = TaskContext.get().partitionId(), 0, None, 0, 0
        announced, originals = None, {}

        def closed() -> pa.RecordBatch:
            file.stream.close()
            row = {"part": part, "number": number, "staged": file.name, "records": records, "bytes": size}
            return pa.RecordBatch.from_pylist([row], _FILES)

        for batch in batches:
            for k, (page_id, first, content) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(3)))):
                if page_id != announced:
                    announced, originals = page_id, {}
                if first is not None:
                    originals[content] = first
                    continue
                url, html = batch.column(3)[k].as_py(), batch.column(4)[k].as_py()
                first = originals.get(hashlib.sha256((html or "").encode()).hexdigest()) if originals else None
                data = page_record(page_id, url, html, first)
                if file is None:
                    file, records, size = filesets.open_staged(folder), 0, len(about)
                    file.stream.write(about)
                file.stream.write(data)
                records, size = records + 1, size + len(data)
                if size >= most:
                    yield closed()
                    number, file = number + 1, None
        if file:
            yield closed()

    return run


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) below ``folder`` and return the manifest.

    Null html counts as empty. Rows without an id are left out. Rows that share an id are all written,
    each judged by its own content, and none refers to itself. Other columns are not read. ``folder`` must
    be new and reachable by every executor.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").where("page_id is not null")
    content = F.coalesce("html", F.lit(""))
    prints = pages.where(F.octet_length(content) >= revisit_bytes).select("page_id", F.sha2(content, 256).alias("print"))
    firsts = prints.groupBy("print").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = prints.join(firsts, "print").where("page_id != first").select("page_id", "first", "print").distinct()
    # Revisits reach their pages through the sort that the files need anyway, not through a join.
    rows = revisits.unionByName(pages, allowMissingColumns=True).select("page_id", "first", "print", "url", "html")
    written = (
        rows.repartitionByRange("page_id")
        .sortWithinPartitions("page_id", F.col("first").asc_nulls_last())
        .mapInArrow(_write(folder, file_bytes), "part int, number int, staged string, records long, bytes long")
    )
    return filesets.publish(written, folder, ".warc.gz")


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to`` of all records."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with filesets.open_published(folder, name) as stream:
                    rows = [(r.page_id, r.payload_bytes, r.digest, r.kind, r.refers_to) for r in read_records(stream)]
                columns = zip(*rows) if rows else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return filesets.dealt(manifest.select("file")).mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and report what the archives hold."""
    target = shared_scratch(spark, "archives")
    return read_archives(write_archives(table(spark, folder, "pages"), target), target)
