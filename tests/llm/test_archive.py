"""Exact round trips of pages through archive files."""

import base64
import glob
import hashlib
import io

import pytest

from fleetpulse.llm import archive as A

# Invented pages with repeated, missing and awkward content.
PAGES = [
    (5, "http://a.example/x y", "<p>same</p>"),
    (2, None, "<p>same</p>"),
    (9, "http://a.example/\r\nX: 1", "<p>same</p>"),
    (1, "http://é.example", None),
    (4, "u", ""),
    (7, "u", "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n"),
    (8, "u", "é\U0001f600" * 5000),
]


def expected(pages, least=0):
    rows = {}
    for page_id, _, html in pages:
        data = (html or "").encode()
        first = min(p for p, _, h in pages if (h or "") == (html or ""))
        revisit = first != page_id and len(data) >= least
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        rows[page_id] = (len(data), digest, "revisit" if revisit else "response", first if revisit else None)
    return rows


@pytest.mark.parametrize("file_bytes, least", [(1 << 30, 0), (1, 0), (1 << 30, 5)])
def test_round_trip(spark, scratch_dir, file_bytes, least):
    pages = spark.createDataFrame([(*p, 0) for p in PAGES], "page_id long, url string, html string, first int")
    folder = scratch_dir + "/pages"
    manifest = A.write_archives(pages.repartition(3), folder, file_bytes, least)
    found = {r[0]: tuple(r[1:]) for r in A.read_archives(manifest, folder).collect()}
    assert found == expected(PAGES, least)
    files = sorted(glob.glob(folder + "/*.warc.gz"))
    assert len(files) == manifest.count() and (file_bytes > 1 or len(files) == len(PAGES))
    order = [r.page_id for f in files for r in A.read_records(open(f, "rb"))]
    assert order == sorted(order)


def test_repeated_ids_with_other_content(spark, scratch_dir):
    pages = [(1, "a", "one"), (2, "b", "one"), (2, "c", "two"), (2, "c", "two"), (3, "d", "two"), (3, "e", None), (3, "f", "one")]
    manifest = A.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch_dir + "/pages")
    found = [r for f in glob.glob(scratch_dir + "/pages/*.warc.gz") for r in A.read_records(open(f, "rb"))]
    assert sorted((r.page_id, r.refers_to or 0, r.payload or b"-") for r in found) == [
        (1, 0, b"one"), (2, 0, b"two"), (2, 0, b"two"), (2, 1, b"-"), (3, 0, b"-"), (3, 1, b"-"), (3, 2, b"-"),
    ]
    assert A.read_archives(manifest, scratch_dir + "/pages").count() == len(pages)


def test_payload_is_kept():
    record = next(A.read_records(io.BytesIO(A.page_record(7, "u", PAGES[5][2], None))))
    assert record.payload.decode() == PAGES[5][2]


def test_damage_is_noticed():
    data = A._record([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:page:1>"), ("WARC-Payload-Digest", "sha1:A"), ("WARC-Block-Digest", "sha1:A")], b"x")
    with pytest.raises(ValueError):
        list(A.read_records(io.BytesIO(data)))


def test_empty_table(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert A.read_archives(A.write_archives(pages, scratch_dir + "/none"), scratch_dir + "/none").count() == 0
